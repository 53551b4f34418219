-- Journal lines of the row-local posting rules: numbered per voucher in rule order, sign split into debit and credit.
SELECT entity_id, doc_id, kind || ':' || doc_id || ':' || CAST(step AS VARCHAR) AS voucher_id,
       CAST(row_number() OVER (PARTITION BY doc_id, step ORDER BY o) AS INTEGER) AS line_no, posted_at, code AS account_code,
       greatest(s, 0)::DECIMAL(18,2) AS debit, greatest(-s, 0)::DECIMAL(18,2) AS credit, kind
FROM ({{posting_legs}})
