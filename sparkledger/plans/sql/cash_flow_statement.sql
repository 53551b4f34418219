-- Each cash voucher's other lines by kind, summed by year; opening vouchers apart.
WITH l AS (SELECT DISTINCT line_id, voucher_id, split_part(regexp_replace(trim(account_code), '\.0$', ''), '.', 1) AS m,
                  coalesce(debit, 0) - coalesce(credit, 0) AS a FROM ledger_lines),
j AS (SELECT l.*, entity_id, CAST(year(posted_at) AS INTEGER) AS year, source = 'opening' AS o, m IN ('100', '102') AS cash FROM l JOIN ledger_vouchers USING (voucher_id)),
f AS (SELECT * FROM j WHERE voucher_id IN (SELECT voucher_id FROM j WHERE cash)),
y AS (SELECT entity_id, year, sum(a) FILTER (cash) AS change, coalesce(sum(a) FILTER (cash AND o), 0) AS opening_entries,
             coalesce(sum(-a) FILTER (NOT cash AND NOT o AND (m LIKE '11%' OR m LIKE '2%')), 0) AS investing,
             coalesce(sum(-a) FILTER (NOT cash AND NOT o AND (m LIKE '30%' OR m LIKE '40%' OR m LIKE '5%')), 0) AS financing,
             coalesce(sum(-a) FILTER (NOT cash AND NOT o), 0) AS flows FROM f GROUP BY ALL)
SELECT entity_id, year, coalesce((SELECT sum(change) FROM y p WHERE p.entity_id = y.entity_id AND p.year < y.year), 0)::DECIMAL(28,2) AS opening_cash,
       opening_entries::DECIMAL(28,2) AS opening_entries, (flows - investing - financing)::DECIMAL(28,2) AS operating,
       investing::DECIMAL(28,2) AS investing, financing::DECIMAL(28,2) AS financing, (change - opening_entries - flows)::DECIMAL(28,2) AS unexplained,
       (SELECT sum(change) FROM y p WHERE p.entity_id = y.entity_id AND p.year <= y.year)::DECIMAL(28,2) AS closing_cash
FROM y
