-- VAT settlement: output against input VAT, the gap to 190 (carried forward) or 360 (payable).
WITH l AS (SELECT DISTINCT line_id, voucher_id, regexp_replace(trim(account_code), '\.0$', '') AS account_code, coalesce(debit, 0) AS debit, coalesce(credit, 0) AS credit, asset_id FROM ledger_lines),
j AS (SELECT l.*, v.entity_id, v.posted_at, v.source, v.description, v.counterparty_id FROM l JOIN ledger_vouchers v USING (voucher_id)),
jm AS (SELECT *, CASE WHEN regexp_matches(split_part(account_code, '.', 1), '^[0-9]+$') THEN TRY_CAST(split_part(account_code, '.', 1) AS INTEGER) END AS main_code FROM j),
jc AS (SELECT *, TRY_CAST(left(CAST(main_code AS VARCHAR), 1) AS INTEGER) AS cls FROM jm),
names AS (SELECT code AS account_code, arg_min(name, (loaded_at, name)) AS name FROM (SELECT regexp_replace(trim(account_code), '\.0$', '') AS code, name, loaded_at FROM accounts) GROUP BY code),
v AS (SELECT entity_id, coalesce(sum(debit - credit) FILTER (account_code = '191'), 0) AS i,
             coalesce(sum(credit - debit) FILTER (account_code = '391'), 0) AS o FROM jc GROUP BY entity_id),
rows AS (SELECT entity_id, '391' AS account_code, o AS s FROM v
         UNION ALL SELECT entity_id, '191', -i FROM v
         UNION ALL SELECT entity_id, '190', CASE WHEN i > o THEN i - o ELSE 0 END FROM v
         UNION ALL SELECT entity_id, '360', -(CASE WHEN o > i THEN o - i ELSE 0 END) FROM v)
SELECT entity_id, account_code, greatest(s, 0)::DECIMAL(28,2) AS debit, greatest(-s, 0)::DECIMAL(28,2) AS credit FROM rows WHERE s <> 0
