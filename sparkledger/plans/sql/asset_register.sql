-- Fixed-asset register with accumulated depreciation from the journal and net book value.
WITH l AS (SELECT DISTINCT line_id, voucher_id, regexp_replace(trim(account_code), '\.0$', '') AS account_code, coalesce(debit, 0) AS debit, coalesce(credit, 0) AS credit, asset_id FROM ledger_lines),
j AS (SELECT l.*, v.entity_id, v.posted_at, v.source, v.description, v.counterparty_id FROM l JOIN ledger_vouchers v USING (voucher_id)),
jm AS (SELECT *, CASE WHEN regexp_matches(split_part(account_code, '.', 1), '^[0-9]+$') THEN TRY_CAST(split_part(account_code, '.', 1) AS INTEGER) END AS main_code FROM j),
jc AS (SELECT *, TRY_CAST(left(CAST(main_code AS VARCHAR), 1) AS INTEGER) AS cls FROM jm),
names AS (SELECT code AS account_code, arg_min(name, (loaded_at, name)) AS name FROM (SELECT regexp_replace(trim(account_code), '\.0$', '') AS code, name, loaded_at FROM accounts) GROUP BY code),
acc AS (SELECT asset_id, sum(credit - debit) AS acc, count(DISTINCT voucher_id) FILTER (credit > 0) AS n FROM jc
         WHERE asset_id IS NOT NULL AND main_code IN (257, 268, 278) GROUP BY asset_id),
fa AS (SELECT asset_id, entity_id, name, regexp_replace(trim(account_code), '\.0$', '') AS account_code, purchase_date, cost, life_years,
              CASE WHEN lower(trim(method)) IN ('straight_line', 'declining', 'pro_rata') THEN lower(trim(method)) ELSE 'straight_line' END AS method,
              lower(trim(status)) AS status FROM fixed_assets)
SELECT fa.asset_id, entity_id, name, account_code, cost::DECIMAL(18,2) AS cost, coalesce(acc.acc, 0)::DECIMAL(28,2) AS accumulated,
       (cost - coalesce(acc.acc, 0))::DECIMAL(28,2) AS nbv, status
FROM fa LEFT JOIN acc USING (asset_id)
