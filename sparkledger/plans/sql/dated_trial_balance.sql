-- Trial balance of the lines posted up to the end of 17 August 2024.
WITH l AS (SELECT DISTINCT line_id, voucher_id, regexp_replace(trim(account_code), '\.0$', '') AS account_code, coalesce(debit, 0) AS debit, coalesce(credit, 0) AS credit, asset_id FROM ledger_lines),
j AS (SELECT l.*, v.entity_id, v.posted_at, v.source, v.description, v.counterparty_id FROM l JOIN ledger_vouchers v USING (voucher_id) WHERE v.posted_at < TIMESTAMP '2024-08-18'),
jm AS (SELECT *, CASE WHEN regexp_matches(split_part(account_code, '.', 1), '^[0-9]+$') THEN TRY_CAST(split_part(account_code, '.', 1) AS INTEGER) END AS main_code FROM j),
jc AS (SELECT *, TRY_CAST(left(CAST(main_code AS VARCHAR), 1) AS INTEGER) AS cls FROM jm),
names AS (SELECT code AS account_code, arg_min(name, (loaded_at, name)) AS name FROM (SELECT regexp_replace(trim(account_code), '\.0$', '') AS code, name, loaded_at FROM accounts) GROUP BY code)
SELECT entity_id, account_code, n.name, sum(debit)::DECIMAL(28,2) AS debit_total, sum(credit)::DECIMAL(28,2) AS credit_total,
       (sum(debit) - sum(credit))::DECIMAL(28,2) AS balance,
       CASE WHEN sum(debit) > sum(credit) THEN 'debit' WHEN sum(debit) < sum(credit) THEN 'credit' ELSE 'zero' END AS side
FROM j LEFT JOIN names n USING (account_code) GROUP BY entity_id, account_code, n.name
