-- Full depreciation schedule by a recursive fold over the years, in whole cents with half-up rounding.
WITH RECURSIVE fa AS (
  SELECT asset_id, CAST(round(cost * 100) AS HUGEINT) AS cost_c, life_years AS life,
         CASE WHEN lower(trim(method)) IN ('straight_line', 'declining', 'pro_rata') THEN lower(trim(method)) ELSE 'straight_line' END AS method,
         lower(trim(method)) = 'pro_rata' OR split_part(regexp_replace(trim(account_code), '\.0$', ''), '.', 1) = '254' AS pro,
         13 - coalesce(month(purchase_date), 1) AS months
  FROM fixed_assets WHERE cost > 0 AND life_years >= 1),
s(asset_id, y, nbv_c, charge_c) AS (
  SELECT asset_id, 0, cost_c, CAST(NULL AS HUGEINT) FROM fa
  UNION ALL
  SELECT asset_id, y, nbv_c - ch, ch FROM (
    SELECT s.asset_id, s.y + 1 AS y, s.nbv_c,
           least(s.nbv_c, CASE WHEN fa.pro AND s.y + 1 = 1 THEN floor((2 * fa.cost_c * fa.months + fa.life * 12) / (2 * fa.life * 12))
                               WHEN s.y + 1 >= fa.life THEN s.nbv_c
                               WHEN fa.method = 'declining' THEN floor((4 * s.nbv_c + fa.life) / (2 * fa.life))
                               ELSE floor((2 * fa.cost_c + fa.life) / (2 * fa.life)) END) AS ch
    FROM s JOIN fa USING (asset_id) WHERE s.nbv_c > 1) t
  WHERE ch > 0)
SELECT s.asset_id, CAST(y AS INTEGER) AS year_no, (charge_c / 100)::DECIMAL(18,2) AS charge,
       ((fa.cost_c - nbv_c) / 100)::DECIMAL(18,2) AS accumulated, (nbv_c / 100)::DECIMAL(18,2) AS nbv
FROM s JOIN fa USING (asset_id) WHERE y >= 1
