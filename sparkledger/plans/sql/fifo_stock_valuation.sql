-- Brute-force FIFO stock value: unmatched part of every lot at its price.
WITH m AS (SELECT move_id, entity_id, upper(trim(product)) AS product, lower(trim(direction)) AS direction, quantity, unit_price, moved_at
      FROM stock_moves WHERE quantity <> 0),
lots AS (SELECT *, sum(quantity) OVER o - quantity AS s, sum(quantity) OVER o AS e FROM m WHERE direction = 'in'
         WINDOW o AS (PARTITION BY entity_id, product ORDER BY moved_at, move_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
iss AS (SELECT *, sum(quantity) OVER o - quantity AS s, sum(quantity) OVER o AS e FROM m WHERE direction = 'out'
        WINDOW o AS (PARTITION BY entity_id, product ORDER BY moved_at, move_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
pairs AS (SELECT i.move_id AS issue_id, l.move_id AS lot_id, least(i.e, l.e) - greatest(i.s, l.s) AS q, coalesce(l.unit_price, 0) AS price,
                 l.moved_at > i.moved_at AS later
          FROM iss i JOIN lots l ON i.entity_id = l.entity_id AND i.product = l.product AND l.s < i.e AND i.s < l.e),
used AS (SELECT lot_id, sum(q) AS q FROM pairs GROUP BY lot_id),
lv AS (SELECT l.entity_id, l.product, l.quantity, coalesce(u.q, 0) AS used, (l.quantity - coalesce(u.q, 0)) * coalesce(l.unit_price, 0) AS rest
       FROM lots l LEFT JOIN used u ON u.lot_id = l.move_id)
SELECT entity_id, product, sum(quantity)::DECIMAL(28,4) AS lot_qty, sum(used)::DECIMAL(28,4) AS issued_qty,
       (sum(quantity) - sum(used))::DECIMAL(28,4) AS remaining_qty,
       (sign(sum(rest)) * floor(abs(sum(rest)) * 100 + 0.5) / 100)::DECIMAL(28,2) AS remaining_value
FROM lv GROUP BY entity_id, product
