-- Cash and bank debits by weekday (Monday 0) over 2025-12-24 to 2025-12-31, zero-filled.
WITH l AS (SELECT DISTINCT line_id, voucher_id, regexp_replace(trim(account_code), '\.0$', '') AS account_code, coalesce(debit, 0) AS debit, coalesce(credit, 0) AS credit, asset_id FROM ledger_lines),
j AS (SELECT l.*, v.entity_id, v.posted_at, v.source, v.description, v.counterparty_id FROM l JOIN ledger_vouchers v USING (voucher_id)),
jm AS (SELECT *, CASE WHEN regexp_matches(split_part(account_code, '.', 1), '^[0-9]+$') THEN TRY_CAST(split_part(account_code, '.', 1) AS INTEGER) END AS main_code FROM j),
jc AS (SELECT *, TRY_CAST(left(CAST(main_code AS VARCHAR), 1) AS INTEGER) AS cls FROM jm),
names AS (SELECT code AS account_code, arg_min(name, (loaded_at, name)) AS name FROM (SELECT regexp_replace(trim(account_code), '\.0$', '') AS code, name, loaded_at FROM accounts) GROUP BY code),
e AS (SELECT DISTINCT entity_id FROM j),
g AS (SELECT entity_id, w AS weekday FROM e, range(0, 7) t(w)),
f AS (SELECT entity_id, (isodow(posted_at) - 1) AS weekday, sum(debit) AS inflow FROM j
      WHERE account_code IN ('100', '102') AND CAST(posted_at AS DATE) BETWEEN DATE '2025-12-24' AND DATE '2025-12-31'
      GROUP BY ALL)
SELECT g.entity_id, g.weekday::INTEGER AS weekday, coalesce(f.inflow, 0)::DECIMAL(28,2) AS inflow
FROM g LEFT JOIN f USING (entity_id, weekday)
