-- Balance sheet accounts summed at four levels.
WITH s AS (SELECT entity_id, CASE WHEN account_class <= 2 THEN 'assets' ELSE 'funding' END AS side, account_class,
                  CAST(left(split_part(account_code, '.', 1)::INTEGER::VARCHAR, 2) AS INTEGER) AS account_group, account_code, signed FROM ({{balance_sheet}}))
SELECT entity_id, 'account' AS level, side, account_class, account_group, account_code, sum(signed)::DECIMAL(28,2) AS amount, count(*) AS accounts FROM s GROUP BY ALL
UNION ALL SELECT entity_id, 'group', side, account_class, account_group, NULL, sum(signed)::DECIMAL(28,2), count(*) FROM s GROUP BY ALL
UNION ALL SELECT entity_id, 'class', side, account_class, NULL, NULL, sum(signed)::DECIMAL(28,2), count(*) FROM s GROUP BY ALL
UNION ALL SELECT entity_id, 'side', side, NULL, NULL, NULL, sum(signed)::DECIMAL(28,2), count(*) FROM s GROUP BY ALL
