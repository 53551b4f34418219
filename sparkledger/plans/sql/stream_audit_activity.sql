-- Audit actions per entity and action, with the latest time, after the log stream is drained.
SELECT entity_id, action, count(*) AS events, max(logged_at) AS last_logged_at FROM audit_log GROUP BY entity_id, action
