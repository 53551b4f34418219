-- Journal codes missing from every chart load, with a placeholder name.
WITH l AS (SELECT DISTINCT line_id, voucher_id, regexp_replace(trim(account_code), '\.0$', '') AS account_code, coalesce(debit, 0) AS debit, coalesce(credit, 0) AS credit, asset_id FROM ledger_lines),
j AS (SELECT l.*, v.entity_id, v.posted_at, v.source, v.description, v.counterparty_id FROM l JOIN ledger_vouchers v USING (voucher_id)),
jm AS (SELECT *, CASE WHEN regexp_matches(split_part(account_code, '.', 1), '^[0-9]+$') THEN TRY_CAST(split_part(account_code, '.', 1) AS INTEGER) END AS main_code FROM j),
jc AS (SELECT *, TRY_CAST(left(CAST(main_code AS VARCHAR), 1) AS INTEGER) AS cls FROM jm),
names AS (SELECT code AS account_code, arg_min(name, (loaded_at, name)) AS name FROM (SELECT regexp_replace(trim(account_code), '\.0$', '') AS code, name, loaded_at FROM accounts) GROUP BY code)
SELECT DISTINCT account_code, 'Account ' || account_code AS name FROM j
WHERE account_code NOT IN (SELECT regexp_replace(trim(account_code), '\.0$', '') FROM accounts)
