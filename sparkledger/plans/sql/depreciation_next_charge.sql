-- Next year's depreciation charge of every active asset, computed in whole cents with half-up rounding.
WITH l AS (SELECT DISTINCT line_id, voucher_id, regexp_replace(trim(account_code), '\.0$', '') AS account_code, coalesce(debit, 0) AS debit, coalesce(credit, 0) AS credit, asset_id FROM ledger_lines),
j AS (SELECT l.*, v.entity_id, v.posted_at, v.source, v.description, v.counterparty_id FROM l JOIN ledger_vouchers v USING (voucher_id)),
jm AS (SELECT *, CASE WHEN regexp_matches(split_part(account_code, '.', 1), '^[0-9]+$') THEN TRY_CAST(split_part(account_code, '.', 1) AS INTEGER) END AS main_code FROM j),
jc AS (SELECT *, TRY_CAST(left(CAST(main_code AS VARCHAR), 1) AS INTEGER) AS cls FROM jm),
names AS (SELECT code AS account_code, arg_min(name, (loaded_at, name)) AS name FROM (SELECT regexp_replace(trim(account_code), '\.0$', '') AS code, name, loaded_at FROM accounts) GROUP BY code),
acc AS (SELECT asset_id, sum(credit - debit) AS acc, count(DISTINCT voucher_id) FILTER (credit > 0) AS n FROM jc
         WHERE asset_id IS NOT NULL AND main_code IN (257, 268, 278) GROUP BY asset_id),
fa AS (SELECT asset_id, entity_id, name, regexp_replace(trim(account_code), '\.0$', '') AS account_code, purchase_date, cost, life_years,
              CASE WHEN lower(trim(method)) IN ('straight_line', 'declining', 'pro_rata') THEN lower(trim(method)) ELSE 'straight_line' END AS method,
              lower(trim(status)) AS status FROM fixed_assets),
d AS (SELECT fa.*, CAST(round(cost * 100) AS HUGEINT) AS cost_c, CAST(round((cost - coalesce(acc.acc, 0)) * 100) AS HUGEINT) AS nbv_c,
             1 + coalesce(acc.n, 0) AS y,
             method = 'pro_rata' OR split_part(account_code, '.', 1) = '254' AS pro,
             13 - coalesce(month(purchase_date), 1) AS months
      FROM fa LEFT JOIN acc USING (asset_id)
      WHERE status = 'active' AND life_years >= 1 AND cost > 0 AND cost - coalesce(acc.acc, 0) > 0.01),
c AS (SELECT *, CASE WHEN pro AND y = 1 THEN floor((2 * cost_c * months + life_years * 12) / (2 * life_years * 12))
                     WHEN y >= life_years THEN nbv_c
                     WHEN method = 'declining' THEN floor((4 * nbv_c + life_years) / (2 * life_years))
                     ELSE floor((2 * cost_c + life_years) / (2 * life_years)) END AS raw_c FROM d)
SELECT asset_id, entity_id, CAST(y AS INTEGER) AS year_no, (least(raw_c, nbv_c) / 100)::DECIMAL(18,2) AS charge
FROM c WHERE least(raw_c, nbv_c) <> 0
