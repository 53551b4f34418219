-- Period-close checklist: latest state of steps 0 to 11 per entity, progress and stage.
WITH s AS (SELECT entity_id, step_index, arg_max(done, seq) AS done FROM checklist_events WHERE step_index BETWEEN 0 AND 11 GROUP BY entity_id, step_index),
e AS (SELECT DISTINCT entity_id FROM checklist_events),
d AS (SELECT e.entity_id, coalesce(count(*) FILTER (s.done), 0) AS n FROM e LEFT JOIN s USING (entity_id) GROUP BY e.entity_id),
p AS (SELECT entity_id, n, CAST(floor((200 * n + 12) / 24) AS INTEGER) AS progress FROM d)
SELECT entity_id, CAST(n AS INTEGER) AS done_steps, progress,
       CASE WHEN progress = 0 THEN 'not_started' WHEN progress < 40 THEN 'recording' WHEN progress < 80 THEN 'valuation'
            WHEN progress < 100 THEN 'final_checks' ELSE 'complete' END AS stage
FROM p
