-- Rows written per entity and layout by the report export.
WITH l AS (SELECT DISTINCT line_id, voucher_id, regexp_replace(trim(account_code), '\.0$', '') AS account_code, coalesce(debit, 0) AS debit, coalesce(credit, 0) AS credit, asset_id FROM ledger_lines),
j AS (SELECT l.*, v.entity_id, v.posted_at, v.source, v.description, v.counterparty_id FROM l JOIN ledger_vouchers v USING (voucher_id)),
jm AS (SELECT *, CASE WHEN regexp_matches(split_part(account_code, '.', 1), '^[0-9]+$') THEN TRY_CAST(split_part(account_code, '.', 1) AS INTEGER) END AS main_code FROM j),
jc AS (SELECT *, TRY_CAST(left(CAST(main_code AS VARCHAR), 1) AS INTEGER) AS cls FROM jm),
names AS (SELECT code AS account_code, arg_min(name, (loaded_at, name)) AS name FROM (SELECT regexp_replace(trim(account_code), '\.0$', '') AS code, name, loaded_at FROM accounts) GROUP BY code),
b AS (SELECT entity_id, account_code, any_value(main_code) AS m, count(*) AS n FROM jc GROUP BY entity_id, account_code),
rows AS (SELECT entity_id, 'trial_balance' AS layout, count(*) AS c FROM b GROUP BY entity_id
         UNION ALL SELECT entity_id, 'balances', count(*) FROM b GROUP BY entity_id
         UNION ALL SELECT entity_id, 'vat', count(*) FROM b WHERE account_code IN ('190', '191', '360', '391') GROUP BY entity_id
         UNION ALL SELECT entity_id, 'inventory', count(*) FROM b WHERE m = 153 GROUP BY entity_id
         UNION ALL SELECT entity_id, 'advances', count(*) FROM b WHERE account_code IN ('126', '159', '326', '340') GROUP BY entity_id
         UNION ALL SELECT entity_id, 'assets', count(*) FROM fixed_assets GROUP BY entity_id
         UNION ALL SELECT entity_id, 'journal', sum(n) FROM b GROUP BY entity_id)
SELECT entity_id, layout, CAST(c AS BIGINT) AS row_count FROM rows
