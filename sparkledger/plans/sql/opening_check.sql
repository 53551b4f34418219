-- Opening documents: asset and funding totals with contra accounts negative, the gap, and openings already posted.
WITH d AS (SELECT DISTINCT ON (doc_id) doc_id, entity_id, lines FROM source_docs WHERE kind = 'opening'),
x AS (SELECT doc_id, unnest(lines) AS e FROM d),
k AS (SELECT doc_id, lower(trim(e.side)) AS side, e.amount AS amount,
             TRY_CAST(split_part(regexp_replace(trim(e.account_code), '\.0$', ''), '.', 1) AS INTEGER) AS m
      FROM x WHERE trim(coalesce(e.account_code, '')) <> '' AND regexp_replace(trim(e.account_code), '\.0$', '') <> '' AND e.amount > 0),
t AS (SELECT doc_id,
             coalesce(sum(CASE WHEN m IN (103, 119, 122, 129, 158, 241, 244, 247, 257, 268, 278, 299) THEN -amount ELSE amount END) FILTER (side = 'asset'), 0) AS a,
             coalesce(sum(CASE WHEN m IN (322, 501, 580, 591) THEN -amount ELSE amount END) FILTER (side = 'funding'), 0) AS f
      FROM k GROUP BY doc_id),
p AS (SELECT entity_id, count(*) AS n FROM ledger_vouchers WHERE source = 'opening' GROUP BY entity_id)
SELECT d.doc_id, d.entity_id, coalesce(t.a, 0)::DECIMAL(28,2) AS asset_total, coalesce(t.f, 0)::DECIMAL(28,2) AS funding_total,
       (coalesce(t.a, 0) - coalesce(t.f, 0))::DECIMAL(28,2) AS gap, CAST(coalesce(p.n, 0) AS BIGINT) AS posted_openings
FROM d LEFT JOIN t USING (doc_id) LEFT JOIN p USING (entity_id)
