-- Audit history with date, time and a padded reference.
SELECT log_id, entity_id, action, details, CAST(logged_at AS DATE) AS log_date, strftime(logged_at, '%H:%M:%S') AS log_time,
       'LOG-' || CASE WHEN length(CAST(log_id AS VARCHAR)) < 6 THEN lpad(CAST(log_id AS VARCHAR), 6, '0') ELSE CAST(log_id AS VARCHAR) END AS ref
FROM audit_log
