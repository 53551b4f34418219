-- Cost reflection at 2025-12-31: 760, 770, 780 through 761, 771, 781 into 631, 632, 660.
WITH l AS (SELECT DISTINCT line_id, voucher_id, regexp_replace(trim(account_code), '\.0$', '') AS account_code, coalesce(debit, 0) AS debit, coalesce(credit, 0) AS credit, asset_id FROM ledger_lines),
j AS (SELECT l.*, v.entity_id, v.posted_at, v.source, v.description, v.counterparty_id FROM l JOIN ledger_vouchers v USING (voucher_id)),
jm AS (SELECT *, CASE WHEN regexp_matches(split_part(account_code, '.', 1), '^[0-9]+$') THEN TRY_CAST(split_part(account_code, '.', 1) AS INTEGER) END AS main_code FROM j),
jc AS (SELECT *, TRY_CAST(left(CAST(main_code AS VARCHAR), 1) AS INTEGER) AS cls FROM jm),
names AS (SELECT code AS account_code, arg_min(name, (loaded_at, name)) AS name FROM (SELECT regexp_replace(trim(account_code), '\.0$', '') AS code, name, loaded_at FROM accounts) GROUP BY code),
upto AS (SELECT * FROM jc WHERE posted_at < TIMESTAMP '2026-01-01'),
tr AS (SELECT * FROM (VALUES (760, '760', '761', '631'), (770, '770', '771', '632'), (780, '780', '781', '660')) v(m, cost, refl, target)),
cb AS (SELECT a.entity_id, tr.cost, tr.refl, tr.target, sum(a.debit - a.credit) AS b FROM upto a JOIN tr ON a.main_code = tr.m
       GROUP BY a.entity_id, tr.cost, tr.refl, tr.target HAVING sum(a.debit - a.credit) <> 0),
refl AS (SELECT entity_id, cost AS cost_account, 1 AS step, refl AS account_code, b AS s FROM cb
         UNION ALL SELECT entity_id, cost, 1, cost, -b FROM cb
         UNION ALL SELECT entity_id, cost, 2, target, b FROM cb
         UNION ALL SELECT entity_id, cost, 2, refl, -b FROM cb),
inc AS (SELECT entity_id, account_code, sum(b) AS b FROM (
          SELECT entity_id, account_code, credit - debit AS b FROM upto WHERE cls = 6
          UNION ALL SELECT entity_id, account_code, -s FROM refl WHERE account_code LIKE '6%')
        GROUP BY entity_id, account_code HAVING sum(b) <> 0),
net AS (SELECT entity_id, sum(b) AS n FROM inc GROUP BY entity_id HAVING sum(b) <> 0)
SELECT entity_id, cost_account, CAST(step AS INTEGER) AS step, account_code,
       greatest(s, 0)::DECIMAL(28,2) AS debit, greatest(-s, 0)::DECIMAL(28,2) AS credit
FROM refl
