-- Records linked by a shared tax number, email or name, followed from each record to all it reaches.
WITH RECURSIVE master AS ({{counterparty_master}}),
balances AS ({{counterparty_balances}}),
v AS (SELECT counterparty_id AS id, entity_id, k, trim(regexp_replace(lower(translate(t, 'ğĞüÜşŞıİöÖçÇ', 'gGuUsSiIoOcC')), '\s+', ' ', 'g')) AS t
      FROM (SELECT counterparty_id, entity_id, unnest(['t', 'e', 'n']) AS k, unnest([tax_no, email, name]) AS t FROM master)),
links AS (SELECT DISTINCT x.id AS a, y.id AS b FROM v x JOIN v y USING (entity_id, k, t) WHERE t <> '' AND x.id <> y.id),
reach AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b),
g AS (SELECT a AS counterparty_id, min(b) AS group_id FROM reach GROUP BY a)
SELECT counterparty_id, b.entity_id, b.name, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, b.balance,
       (sum(b.balance) OVER (PARTITION BY group_id))::DECIMAL(28,2) AS group_balance
FROM g JOIN balances b USING (counterparty_id)
