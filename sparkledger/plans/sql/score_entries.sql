-- Score per submission: 20 points for balancing and 20 per correct line, percentage and band.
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
        FROM got g FULL OUTER JOIN want w ON g.submission_id = w.submission_id AND g.side = w.side AND g.account_code = w.account_code),
bal AS (SELECT h.submission_id, abs(coalesce(sum(g.submitted) FILTER (g.side = 'debit'), 0) - coalesce(sum(g.submitted) FILTER (g.side = 'credit'), 0)) < 0.01 AS balanced
        FROM heads h LEFT JOIN got g USING (submission_id) GROUP BY h.submission_id),
oks AS (SELECT submission_id, count(*) FILTER (status = 'ok') AS ok FROM rec GROUP BY submission_id),
nexp AS (SELECT scenario_id, count(*) AS n FROM k GROUP BY scenario_id),
s AS (SELECT h.submission_id, h.scenario_id, CASE WHEN b.balanced THEN 20 ELSE 0 END + 20 * coalesce(o.ok, 0) AS points, 20 * (1 + n.n) AS mx
      FROM heads h JOIN bal b USING (submission_id) LEFT JOIN oks o USING (submission_id) JOIN nexp n USING (scenario_id)),
p AS (SELECT *, floor((2000 * points + mx) / (2 * mx)) / 10 AS pct FROM s)
SELECT submission_id, scenario_id, CAST(points AS INTEGER) AS points, CAST(mx AS INTEGER) AS max_points, pct::DECIMAL(5,1) AS percent,
       CASE WHEN pct >= 80 THEN 'good' WHEN pct >= 50 THEN 'fair' ELSE 'poor' END AS band
FROM p
