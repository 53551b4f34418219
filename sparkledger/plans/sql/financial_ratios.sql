-- Current, quick and debt-to-equity ratios, half-up to 2 places, 0 on a zero divisor.
WITH l AS (SELECT DISTINCT line_id, voucher_id, regexp_replace(trim(account_code), '\.0$', '') AS account_code, coalesce(debit, 0) AS debit, coalesce(credit, 0) AS credit, asset_id FROM ledger_lines),
j AS (SELECT l.*, v.entity_id, v.posted_at, v.source, v.description, v.counterparty_id FROM l JOIN ledger_vouchers v USING (voucher_id)),
jm AS (SELECT *, CASE WHEN regexp_matches(split_part(account_code, '.', 1), '^[0-9]+$') THEN TRY_CAST(split_part(account_code, '.', 1) AS INTEGER) END AS main_code FROM j),
jc AS (SELECT *, TRY_CAST(left(CAST(main_code AS VARCHAR), 1) AS INTEGER) AS cls FROM jm),
names AS (SELECT code AS account_code, arg_min(name, (loaded_at, name)) AS name FROM (SELECT regexp_replace(trim(account_code), '\.0$', '') AS code, name, loaded_at FROM accounts) GROUP BY code),
v AS (SELECT entity_id, CAST(round(coalesce(sum(debit - credit) FILTER (cls = 1), 0) * 100) AS HUGEINT) AS ca,
             abs(CAST(round(coalesce(sum(debit - credit) FILTER (cls = 3), 0) * 100) AS HUGEINT)) AS stl,
             abs(CAST(round(coalesce(sum(debit - credit) FILTER (cls = 5), 0) * 100) AS HUGEINT)) AS e,
             CAST(round(coalesce(sum(debit - credit) FILTER (main_code = 153), 0) * 100) AS HUGEINT) AS st FROM jc GROUP BY entity_id)
SELECT entity_id,
  (CASE WHEN stl = 0 THEN 0 ELSE sign(ca) * floor((2 * abs(ca) * 100 + stl) / (2 * stl)) / 100 END)::DECIMAL(20,2) AS current_ratio,
  (CASE WHEN stl = 0 THEN 0 ELSE sign(ca - st) * floor((2 * abs(ca - st) * 100 + stl) / (2 * stl)) / 100 END)::DECIMAL(20,2) AS quick_ratio,
  (CASE WHEN e = 0 THEN 0 ELSE floor((2 * stl * 100 + e) / (2 * e)) / 100 END)::DECIMAL(20,2) AS debt_to_equity
FROM v
