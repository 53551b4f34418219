-- Per entity: vouchers with lines, live counterparties and logged actions.
WITH l AS (SELECT DISTINCT line_id, voucher_id, regexp_replace(trim(account_code), '\.0$', '') AS account_code, coalesce(debit, 0) AS debit, coalesce(credit, 0) AS credit, asset_id FROM ledger_lines),
j AS (SELECT l.*, v.entity_id, v.posted_at, v.source, v.description, v.counterparty_id FROM l JOIN ledger_vouchers v USING (voucher_id)),
jm AS (SELECT *, CASE WHEN regexp_matches(split_part(account_code, '.', 1), '^[0-9]+$') THEN TRY_CAST(split_part(account_code, '.', 1) AS INTEGER) END AS main_code FROM j),
jc AS (SELECT *, TRY_CAST(left(CAST(main_code AS VARCHAR), 1) AS INTEGER) AS cls FROM jm),
names AS (SELECT code AS account_code, arg_min(name, (loaded_at, name)) AS name FROM (SELECT regexp_replace(trim(account_code), '\.0$', '') AS code, name, loaded_at FROM accounts) GROUP BY code),
master AS ({{counterparty_master}}),
ents AS (SELECT entity_id FROM ledger_vouchers UNION SELECT entity_id FROM counterparty_changes
         UNION SELECT entity_id FROM audit_log WHERE entity_id IS NOT NULL),
vc AS (SELECT entity_id, count(DISTINCT voucher_id) AS n FROM j GROUP BY entity_id),
cc AS (SELECT entity_id, count(*) AS n FROM master GROUP BY entity_id),
lc AS (SELECT entity_id, count(*) AS n FROM audit_log GROUP BY entity_id)
SELECT e.entity_id, CAST(coalesce(vc.n, 0) AS BIGINT) AS voucher_count, CAST(coalesce(cc.n, 0) AS BIGINT) AS counterparty_count,
       CAST(coalesce(lc.n, 0) AS BIGINT) AS log_count
FROM ents e LEFT JOIN vc USING (entity_id) LEFT JOIN cc USING (entity_id) LEFT JOIN lc USING (entity_id)
