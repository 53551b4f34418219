-- Lines of accepted asset sales: cash at the price, accumulated depreciation and cost removed, gain or loss.
WITH l AS (SELECT DISTINCT line_id, voucher_id, regexp_replace(trim(account_code), '\.0$', '') AS account_code, coalesce(debit, 0) AS debit, coalesce(credit, 0) AS credit, asset_id FROM ledger_lines),
j AS (SELECT l.*, v.entity_id, v.posted_at, v.source, v.description, v.counterparty_id FROM l JOIN ledger_vouchers v USING (voucher_id)),
jm AS (SELECT *, CASE WHEN regexp_matches(split_part(account_code, '.', 1), '^[0-9]+$') THEN TRY_CAST(split_part(account_code, '.', 1) AS INTEGER) END AS main_code FROM j),
jc AS (SELECT *, TRY_CAST(left(CAST(main_code AS VARCHAR), 1) AS INTEGER) AS cls FROM jm),
names AS (SELECT code AS account_code, arg_min(name, (loaded_at, name)) AS name FROM (SELECT regexp_replace(trim(account_code), '\.0$', '') AS code, name, loaded_at FROM accounts) GROUP BY code),
rj AS ({{document_rejects}}),
s AS (SELECT DISTINCT ON (doc_id) doc_id, entity_id, kind, posted_at, asset_id, amount AS price FROM source_docs
      WHERE kind = 'asset_sale' AND doc_id NOT IN (SELECT doc_id FROM rj)),
acc AS (SELECT asset_id, sum(credit - debit) AS acc FROM jc WHERE asset_id IS NOT NULL AND main_code IN (257, 268, 278) GROUP BY asset_id),
a AS (SELECT s.*, regexp_replace(trim(f.account_code), '\.0$', '') AS code, f.cost, coalesce(acc.acc, 0) AS acc
      FROM s JOIN fixed_assets f USING (asset_id) LEFT JOIN acc USING (asset_id)),
legs AS (SELECT doc_id, 1 AS o, '100' AS code, price AS s FROM a
         UNION ALL SELECT doc_id, 2, CASE WHEN code LIKE '26%' THEN '268' WHEN code LIKE '27%' THEN '278' ELSE '257' END, acc FROM a
         UNION ALL SELECT doc_id, 3, code, -cost FROM a
         UNION ALL SELECT doc_id, 4, '679', -greatest(price - (cost - acc), 0) FROM a
         UNION ALL SELECT doc_id, 5, '689', greatest((cost - acc) - price, 0) FROM a)
SELECT a.entity_id, a.doc_id, 'asset_sale:' || a.doc_id || ':1' AS voucher_id,
       CAST(row_number() OVER (PARTITION BY a.doc_id ORDER BY l.o) AS INTEGER) AS line_no, a.posted_at, l.code AS account_code,
       greatest(l.s, 0)::DECIMAL(18,2) AS debit, greatest(-l.s, 0)::DECIMAL(18,2) AS credit
FROM legs l JOIN a USING (doc_id) WHERE l.s <> 0
