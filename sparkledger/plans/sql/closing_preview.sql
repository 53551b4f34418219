-- Closing preview at 2025-12-31: non-zero class 6 and 7 amounts, totals, tax at 22% and net.
WITH l AS (SELECT DISTINCT line_id, voucher_id, regexp_replace(trim(account_code), '\.0$', '') AS account_code, coalesce(debit, 0) AS debit, coalesce(credit, 0) AS credit, asset_id FROM ledger_lines),
j AS (SELECT l.*, v.entity_id, v.posted_at, v.source, v.description, v.counterparty_id FROM l JOIN ledger_vouchers v USING (voucher_id)),
jm AS (SELECT *, CASE WHEN regexp_matches(split_part(account_code, '.', 1), '^[0-9]+$') THEN TRY_CAST(split_part(account_code, '.', 1) AS INTEGER) END AS main_code FROM j),
jc AS (SELECT *, TRY_CAST(left(CAST(main_code AS VARCHAR), 1) AS INTEGER) AS cls FROM jm),
names AS (SELECT code AS account_code, arg_min(name, (loaded_at, name)) AS name FROM (SELECT regexp_replace(trim(account_code), '\.0$', '') AS code, name, loaded_at FROM accounts) GROUP BY code),
b AS (SELECT entity_id, account_code, any_value(cls) AS cls,
             CASE WHEN any_value(cls) = 6 THEN sum(credit - debit) ELSE sum(debit - credit) END AS amount
      FROM jc WHERE posted_at < TIMESTAMP '2026-01-01' AND (cls = 6 OR (cls = 7 AND account_code NOT IN ('761', '771', '781')))
      GROUP BY entity_id, account_code),
r AS (SELECT * FROM b WHERE amount <> 0),
t AS (SELECT *, coalesce(sum(amount) FILTER (cls = 6) OVER e, 0) AS inc, coalesce(sum(amount) FILTER (cls = 7) OVER e, 0) AS cost
      FROM r WINDOW e AS (PARTITION BY entity_id)),
x AS (SELECT *, CASE WHEN inc > 0 THEN floor((2 * CAST(round(inc * 100) AS HUGEINT) * 22 + 100) / 200) / 100 ELSE 0 END AS tax FROM t)
SELECT entity_id, account_code, CAST(cls AS INTEGER) AS class, amount::DECIMAL(28,2) AS amount, inc::DECIMAL(28,2) AS income_total,
       cost::DECIMAL(28,2) AS cost_total, tax::DECIMAL(28,2) AS tax, (inc - tax)::DECIMAL(28,2) AS net
FROM x
