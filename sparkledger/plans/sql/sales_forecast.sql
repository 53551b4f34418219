-- Forecast from the latest three sales months per entity; 0 without sales.
WITH l AS (SELECT DISTINCT line_id, voucher_id, regexp_replace(trim(account_code), '\.0$', '') AS account_code, coalesce(debit, 0) AS debit, coalesce(credit, 0) AS credit, asset_id FROM ledger_lines),
j AS (SELECT l.*, v.entity_id, v.posted_at, v.source, v.description, v.counterparty_id FROM l JOIN ledger_vouchers v USING (voucher_id)),
jm AS (SELECT *, CASE WHEN regexp_matches(split_part(account_code, '.', 1), '^[0-9]+$') THEN TRY_CAST(split_part(account_code, '.', 1) AS INTEGER) END AS main_code FROM j),
jc AS (SELECT *, TRY_CAST(left(CAST(main_code AS VARCHAR), 1) AS INTEGER) AS cls FROM jm),
names AS (SELECT code AS account_code, arg_min(name, (loaded_at, name)) AS name FROM (SELECT regexp_replace(trim(account_code), '\.0$', '') AS code, name, loaded_at FROM accounts) GROUP BY code),
ms AS (SELECT entity_id, year(posted_at) AS y, month(posted_at) AS m, sum(credit) AS sales FROM j WHERE account_code = '600' GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY y DESC, m DESC) AS rn FROM ms),
k AS (SELECT entity_id, count(*) AS n, arg_min(sales, rn) AS latest, arg_max(sales, rn) AS oldest FROM r WHERE rn <= 3 GROUP BY entity_id),
e AS (SELECT DISTINCT entity_id FROM j),
c AS (SELECT e.entity_id, coalesce(n, 0) AS n, CAST(round(latest * 100) AS HUGEINT) * n + CAST(round((latest - oldest) * 100) AS HUGEINT) AS num FROM e LEFT JOIN k USING (entity_id))
SELECT entity_id, n::INTEGER AS months_used,
  (CASE WHEN n = 0 THEN 0 ELSE sign(num) * floor((2 * abs(num) + n) / (2 * n)) / 100 END)::DECIMAL(28,2) AS forecast
FROM c
