-- Class 6 income, class 7 expense, net and margin (divisor 1 when income is 0).
WITH l AS (SELECT DISTINCT line_id, voucher_id, regexp_replace(trim(account_code), '\.0$', '') AS account_code, coalesce(debit, 0) AS debit, coalesce(credit, 0) AS credit, asset_id FROM ledger_lines),
j AS (SELECT l.*, v.entity_id, v.posted_at, v.source, v.description, v.counterparty_id FROM l JOIN ledger_vouchers v USING (voucher_id)),
jm AS (SELECT *, CASE WHEN regexp_matches(split_part(account_code, '.', 1), '^[0-9]+$') THEN TRY_CAST(split_part(account_code, '.', 1) AS INTEGER) END AS main_code FROM j),
jc AS (SELECT *, TRY_CAST(left(CAST(main_code AS VARCHAR), 1) AS INTEGER) AS cls FROM jm),
names AS (SELECT code AS account_code, arg_min(name, (loaded_at, name)) AS name FROM (SELECT regexp_replace(trim(account_code), '\.0$', '') AS code, name, loaded_at FROM accounts) GROUP BY code),
v AS (SELECT entity_id, coalesce(sum(credit - debit) FILTER (cls = 6), 0) AS inc,
             coalesce(sum(debit - credit) FILTER (cls = 7), 0) AS exp FROM jc GROUP BY entity_id),
c AS (SELECT *, CAST(round((inc - exp) * 100) AS HUGEINT) AS n, CASE WHEN inc = 0 THEN 100 ELSE CAST(round(inc * 100) AS HUGEINT) END AS d FROM v)
SELECT entity_id, inc::DECIMAL(28,2) AS income, exp::DECIMAL(28,2) AS expense, (inc - exp)::DECIMAL(28,2) AS net,
       (sign(n) * sign(d) * floor((2 * abs(n) * 10000 + abs(d)) / (2 * abs(d))) / 100)::DECIMAL(30,2) AS margin
FROM c
