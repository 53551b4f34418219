-- Brute-force FIFO: every issue against every lot whose quantity interval it overlaps.
WITH m AS (SELECT move_id, entity_id, upper(trim(product)) AS product, lower(trim(direction)) AS direction, quantity, unit_price, moved_at
      FROM stock_moves WHERE quantity <> 0),
lots AS (SELECT *, sum(quantity) OVER o - quantity AS s, sum(quantity) OVER o AS e FROM m WHERE direction = 'in'
         WINDOW o AS (PARTITION BY entity_id, product ORDER BY moved_at, move_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
iss AS (SELECT *, sum(quantity) OVER o - quantity AS s, sum(quantity) OVER o AS e FROM m WHERE direction = 'out'
        WINDOW o AS (PARTITION BY entity_id, product ORDER BY moved_at, move_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
pairs AS (SELECT i.move_id AS issue_id, l.move_id AS lot_id, least(i.e, l.e) - greatest(i.s, l.s) AS q, coalesce(l.unit_price, 0) AS price,
                 l.moved_at > i.moved_at AS later
          FROM iss i JOIN lots l ON i.entity_id = l.entity_id AND i.product = l.product AND l.s < i.e AND i.s < l.e),
per AS (SELECT issue_id, sum(q) AS mq, sum(q * price) AS c, bool_or(later) AS bo FROM pairs GROUP BY issue_id)
SELECT i.move_id, i.entity_id, i.product, i.quantity, coalesce(p.mq, 0)::DECIMAL(18,4) AS matched_qty,
       (i.quantity - coalesce(p.mq, 0))::DECIMAL(18,4) AS shortfall,
       (floor(coalesce(p.c, 0) * 100 + 0.5) / 100)::DECIMAL(28,2) AS cost, coalesce(p.bo, false) AS backordered
FROM iss i LEFT JOIN per p ON p.issue_id = i.move_id
