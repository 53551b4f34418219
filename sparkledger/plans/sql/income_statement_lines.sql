-- Non-zero class 6 amounts (credit minus debit) with the entity's positive, negative and net totals.
WITH l AS (SELECT DISTINCT line_id, voucher_id, regexp_replace(trim(account_code), '\.0$', '') AS account_code, coalesce(debit, 0) AS debit, coalesce(credit, 0) AS credit, asset_id FROM ledger_lines),
j AS (SELECT l.*, v.entity_id, v.posted_at, v.source, v.description, v.counterparty_id FROM l JOIN ledger_vouchers v USING (voucher_id)),
jm AS (SELECT *, CASE WHEN regexp_matches(split_part(account_code, '.', 1), '^[0-9]+$') THEN TRY_CAST(split_part(account_code, '.', 1) AS INTEGER) END AS main_code FROM j),
jc AS (SELECT *, TRY_CAST(left(CAST(main_code AS VARCHAR), 1) AS INTEGER) AS cls FROM jm),
names AS (SELECT code AS account_code, arg_min(name, (loaded_at, name)) AS name FROM (SELECT regexp_replace(trim(account_code), '\.0$', '') AS code, name, loaded_at FROM accounts) GROUP BY code),
b AS (SELECT entity_id, account_code, sum(credit - debit) AS amount FROM jc WHERE cls = 6 GROUP BY entity_id, account_code HAVING sum(credit - debit) <> 0)
SELECT entity_id, account_code, n.name, amount::DECIMAL(28,2) AS amount,
       coalesce(sum(amount) FILTER (amount > 0) OVER e, 0)::DECIMAL(28,2) AS positive_total,
       coalesce(sum(amount) FILTER (amount < 0) OVER e, 0)::DECIMAL(28,2) AS negative_total,
       (sum(amount) OVER e)::DECIMAL(28,2) AS net_total
FROM b LEFT JOIN names n USING (account_code)
WINDOW e AS (PARTITION BY entity_id)
