-- Audit rows whose action and details contain 'kira' after Unicode lower-casing (İ becomes i with a combining dot, so 'KİRA' does not match).
SELECT log_id, entity_id, action, details FROM audit_log
WHERE contains(lower(replace(action || ' ' || coalesce(details, ''), 'İ', 'i' || chr(775))), 'kira')
