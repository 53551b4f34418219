-- One POST or REJECT event per distinct document, logged at its received_at, with the library's wording.
WITH d AS (SELECT DISTINCT ON (doc_id) doc_id, entity_id, kind, received_at FROM source_docs),
r AS ({{document_rejects}})
SELECT d.entity_id, d.doc_id, CASE WHEN r.reason IS NULL THEN 'POST' ELSE 'REJECT' END AS action,
       CASE WHEN r.reason IS NULL THEN 'posted ' || d.kind || ' document ' || d.doc_id
            ELSE 'rejected ' || d.kind || ' document ' || d.doc_id || ': ' || r.reason END AS details,
       d.received_at AS logged_at
FROM d LEFT JOIN r USING (doc_id)
