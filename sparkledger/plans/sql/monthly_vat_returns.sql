-- VAT returns worked out one month after the other.
WITH RECURSIVE l AS (SELECT DISTINCT line_id, voucher_id, regexp_replace(trim(account_code), '\.0$', '') AS c,
                            coalesce(debit, 0) - coalesce(credit, 0) AS a FROM ledger_lines),
s AS (SELECT entity_id, CAST(date_trunc('month', posted_at) AS DATE) AS month, coalesce(sum(a) FILTER (c = '191'), 0) AS i,
             coalesce(sum(-a) FILTER (c = '391'), 0) AS o, coalesce(sum(a) FILTER (c = '190'), 0) AS n
      FROM l JOIN ledger_vouchers USING (voucher_id) WHERE c IN ('190', '191', '391') GROUP BY ALL),
e AS (SELECT entity_id, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month, min(month) AS first FROM s GROUP BY entity_id),
m AS (SELECT e.*, coalesce(i, 0) AS i, coalesce(o, 0) AS o, coalesce(n, 0) AS n FROM e LEFT JOIN s USING (entity_id, month)),
r AS (SELECT entity_id, month, i::DECIMAL(28,2) AS i, o::DECIMAL(28,2) AS o, n::DECIMAL(28,2) AS carried_in, greatest(0, n + i - o)::DECIMAL(28,2) AS carried_out
      FROM m WHERE month = first
      UNION ALL
      SELECT m.entity_id, m.month, m.i::DECIMAL(28,2), m.o::DECIMAL(28,2), (r.carried_out + m.n)::DECIMAL(28,2), greatest(0, r.carried_out + m.n + m.i - m.o)::DECIMAL(28,2)
      FROM r JOIN m ON m.entity_id = r.entity_id AND m.month = CAST(r.month + INTERVAL 1 MONTH AS DATE))
SELECT entity_id, month, i AS input_vat, o AS output_vat, carried_in, greatest(0, o - i - carried_in)::DECIMAL(28,2) AS payable, carried_out FROM r
