-- T-account ledger: ordered movements with running balance, counts and closing side.
WITH l AS (SELECT DISTINCT line_id, voucher_id, regexp_replace(trim(account_code), '\.0$', '') AS account_code, coalesce(debit, 0) AS debit, coalesce(credit, 0) AS credit, asset_id FROM ledger_lines),
j AS (SELECT l.*, v.entity_id, v.posted_at, v.source, v.description, v.counterparty_id FROM l JOIN ledger_vouchers v USING (voucher_id)),
jm AS (SELECT *, CASE WHEN regexp_matches(split_part(account_code, '.', 1), '^[0-9]+$') THEN TRY_CAST(split_part(account_code, '.', 1) AS INTEGER) END AS main_code FROM j),
jc AS (SELECT *, TRY_CAST(left(CAST(main_code AS VARCHAR), 1) AS INTEGER) AS cls FROM jm),
names AS (SELECT code AS account_code, arg_min(name, (loaded_at, name)) AS name FROM (SELECT regexp_replace(trim(account_code), '\.0$', '') AS code, name, loaded_at FROM accounts) GROUP BY code)
SELECT entity_id, account_code, line_id, posted_at,
       CAST(row_number() OVER w AS INTEGER) AS seq, debit::DECIMAL(18,2) AS debit, credit::DECIMAL(18,2) AS credit,
       (sum(debit - credit) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DECIMAL(28,2) AS running_balance,
       CAST(count(*) OVER p AS BIGINT) AS movement_count,
       (sum(debit) OVER p)::DECIMAL(28,2) AS debit_total, (sum(credit) OVER p)::DECIMAL(28,2) AS credit_total,
       CASE WHEN sum(debit - credit) OVER p > 0 THEN 'debit' WHEN sum(debit - credit) OVER p < 0 THEN 'credit' ELSE 'closed' END AS balance_side
FROM j
WINDOW p AS (PARTITION BY entity_id, account_code), w AS (PARTITION BY entity_id, account_code ORDER BY posted_at, voucher_id, line_id)
