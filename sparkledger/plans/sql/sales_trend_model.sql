-- Least-squares sales trend per entity over its monthly sales of account 600.
WITH l AS (SELECT DISTINCT line_id, voucher_id, regexp_replace(trim(account_code), '\.0$', '') AS account_code, coalesce(debit, 0) AS debit, coalesce(credit, 0) AS credit, asset_id FROM ledger_lines),
j AS (SELECT l.*, v.entity_id, v.posted_at, v.source, v.description, v.counterparty_id FROM l JOIN ledger_vouchers v USING (voucher_id)),
jm AS (SELECT *, CASE WHEN regexp_matches(split_part(account_code, '.', 1), '^[0-9]+$') THEN TRY_CAST(split_part(account_code, '.', 1) AS INTEGER) END AS main_code FROM j),
jc AS (SELECT *, TRY_CAST(left(CAST(main_code AS VARCHAR), 1) AS INTEGER) AS cls FROM jm),
names AS (SELECT code AS account_code, arg_min(name, (loaded_at, name)) AS name FROM (SELECT regexp_replace(trim(account_code), '\.0$', '') AS code, name, loaded_at FROM accounts) GROUP BY code),
ms AS (SELECT entity_id, 12 * year(posted_at) + month(posted_at) AS t, sum(credit) AS sales FROM jc WHERE account_code = '600'
       GROUP BY entity_id, year(posted_at), month(posted_at)),
f AS (SELECT entity_id, count(*) AS n, regr_slope(CAST(sales AS DOUBLE), CAST(t AS DOUBLE)) AS b,
             regr_intercept(CAST(sales AS DOUBLE), CAST(t AS DOUBLE)) AS a, max(t) AS tl FROM ms GROUP BY entity_id HAVING count(*) >= 2)
SELECT entity_id, CAST(n AS INTEGER) AS months, b AS slope, a AS intercept, a + b * (tl + 1) AS prediction FROM f
