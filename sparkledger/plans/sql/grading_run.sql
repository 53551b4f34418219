-- Scores of every submission of a known scenario.
SELECT * FROM ({{score_entries}})
