-- The five latest audit events per entity.
SELECT * FROM (SELECT entity_id, (row_number() OVER (PARTITION BY entity_id ORDER BY logged_at DESC, log_id DESC))::INTEGER AS rank,
  log_id, action, logged_at FROM audit_log WHERE entity_id IS NOT NULL) WHERE rank <= 5
