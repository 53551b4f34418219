-- Input and output VAT, the gap, shares and status per entity.
WITH l AS (SELECT DISTINCT line_id, voucher_id, regexp_replace(trim(account_code), '\.0$', '') AS account_code, coalesce(debit, 0) AS debit, coalesce(credit, 0) AS credit, asset_id FROM ledger_lines),
j AS (SELECT l.*, v.entity_id, v.posted_at, v.source, v.description, v.counterparty_id FROM l JOIN ledger_vouchers v USING (voucher_id)),
jm AS (SELECT *, CASE WHEN regexp_matches(split_part(account_code, '.', 1), '^[0-9]+$') THEN TRY_CAST(split_part(account_code, '.', 1) AS INTEGER) END AS main_code FROM j),
jc AS (SELECT *, TRY_CAST(left(CAST(main_code AS VARCHAR), 1) AS INTEGER) AS cls FROM jm),
names AS (SELECT code AS account_code, arg_min(name, (loaded_at, name)) AS name FROM (SELECT regexp_replace(trim(account_code), '\.0$', '') AS code, name, loaded_at FROM accounts) GROUP BY code),
v AS (SELECT entity_id, coalesce(sum(debit - credit) FILTER (account_code = '191'), 0) AS i,
             coalesce(sum(credit - debit) FILTER (account_code = '391'), 0) AS o FROM j GROUP BY entity_id)
SELECT entity_id, i::DECIMAL(28,2) AS input_vat, o::DECIMAL(28,2) AS output_vat, abs(i - o)::DECIMAL(28,2) AS gap,
  CASE WHEN i + o <> 0 THEN (sign(i * (i + o)) * floor((2 * abs(CAST(round(i * 100) AS HUGEINT)) * 10000 + abs(CAST(round((i + o) * 100) AS HUGEINT))) / (2 * abs(CAST(round((i + o) * 100) AS HUGEINT)))) / 100)::DECIMAL(10,2) END AS input_share,
  CASE WHEN i + o <> 0 THEN (sign(o * (i + o)) * floor((2 * abs(CAST(round(o * 100) AS HUGEINT)) * 10000 + abs(CAST(round((i + o) * 100) AS HUGEINT))) / (2 * abs(CAST(round((i + o) * 100) AS HUGEINT)))) / 100)::DECIMAL(10,2) END AS output_share,
  CASE WHEN i > o THEN 'carried_forward' ELSE 'payable' END AS status
FROM v
