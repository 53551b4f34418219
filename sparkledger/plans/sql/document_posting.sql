-- Every accepted document's journal lines: row-local rules, asset sales and stock counts with a positive COGS.
WITH sc AS (SELECT c.entity_id, c.doc_id, d.posted_at, c.cogs,
                   coalesce(nullif(regexp_replace(trim(d.account), '\.0$', ''), ''), '153') AS account
            FROM ({{periodic_cogs}}) c
            JOIN (SELECT DISTINCT ON (doc_id) doc_id, posted_at, account FROM source_docs WHERE kind = 'stock_count') d USING (doc_id)
            WHERE c.cogs > 0 AND c.doc_id NOT IN (SELECT doc_id FROM ({{document_rejects}})))
SELECT entity_id, doc_id, voucher_id, line_no, posted_at, account_code, debit, credit FROM ({{posting_lines}})
UNION ALL
SELECT * FROM ({{asset_sale_lines}})
UNION ALL
SELECT entity_id, doc_id, 'stock_count:' || doc_id || ':1', 1, posted_at, '621', cogs::DECIMAL(18,2), 0::DECIMAL(18,2) FROM sc
UNION ALL
SELECT entity_id, doc_id, 'stock_count:' || doc_id || ':1', 2, posted_at, account, 0::DECIMAL(18,2), cogs::DECIMAL(18,2) FROM sc
