-- Submitted entries against the answer key per submission, side and account.
WITH k AS (SELECT DISTINCT scenario_id, lower(trim(side)) AS side, regexp_replace(trim(account_code), '\.0$', '') AS account_code, amount, tolerance FROM answer_keys),
sub AS (SELECT DISTINCT ON (submission_id, line_no) * FROM submissions WHERE scenario_id IN (SELECT scenario_id FROM k)),
heads AS (SELECT DISTINCT submission_id, scenario_id FROM sub),
got AS (SELECT submission_id, lower(trim(side)) AS side, regexp_replace(trim(account_code), '\.0$', '') AS account_code, sum(amount) AS submitted
        FROM sub WHERE amount > 0 GROUP BY 1, 2, 3),
want AS (SELECT h.submission_id, k.side, k.account_code, k.amount AS expected, k.tolerance FROM heads h JOIN k USING (scenario_id)),
rec AS (SELECT coalesce(g.submission_id, w.submission_id) AS submission_id, coalesce(g.side, w.side) AS side,
               coalesce(g.account_code, w.account_code) AS account_code, g.submitted, w.expected,
               CASE WHEN g.submitted IS NOT NULL AND w.expected IS NOT NULL AND abs(g.submitted - w.expected) <= w.tolerance THEN 'ok'
                    WHEN g.submitted IS NOT NULL AND w.expected IS NOT NULL THEN 'wrong_amount'
                    WHEN w.expected IS NOT NULL THEN 'missing' ELSE 'extra' END AS status
        FROM got g FULL OUTER JOIN want w ON g.submission_id = w.submission_id AND g.side = w.side AND g.account_code = w.account_code)
SELECT r.submission_id, h.scenario_id, r.side, r.account_code, r.submitted::DECIMAL(28,2) AS submitted,
       r.expected::DECIMAL(18,2) AS expected, r.status
FROM rec r JOIN heads h USING (submission_id)
