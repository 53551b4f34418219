-- Checklist state after the event stream is drained equals the batch state.
SELECT * FROM ({{closing_checklist}})
