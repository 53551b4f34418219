-- Depreciation lines of each asset's next year: Dr 770 and Cr the accumulated depreciation account.
WITH n AS ({{depreciation_next_charge}}),
a AS (SELECT asset_id, regexp_replace(trim(account_code), '\.0$', '') AS code FROM fixed_assets)
SELECT entity_id, asset_id, year_no, '770' AS account_code, charge AS debit, 0::DECIMAL(18,2) AS credit FROM n
UNION ALL
SELECT entity_id, asset_id, year_no, CASE WHEN code LIKE '26%' THEN '268' WHEN code LIKE '27%' THEN '278' ELSE '257' END,
       0::DECIMAL(18,2), charge FROM n JOIN a USING (asset_id)
