-- Open receivables by age, each charge paid by the settlements that older charges leave over.
WITH l AS (SELECT DISTINCT line_id, voucher_id, regexp_replace(trim(account_code), '\.0$', '') AS account_code,
                  coalesce(debit, 0) - coalesce(credit, 0) AS a FROM ledger_lines),
j AS (SELECT l.line_id, l.voucher_id, a, v.entity_id, v.counterparty_id, v.posted_at FROM l JOIN ledger_vouchers v USING (voucher_id)
      WHERE account_code IN ('120', '121') AND v.counterparty_id IS NOT NULL AND v.posted_at < TIMESTAMP '2026-01-01'),
master AS ({{counterparty_master}}),
s AS (SELECT entity_id, counterparty_id, sum(a) AS balance, coalesce(sum(-a) FILTER (a < 0), 0) AS paid FROM j GROUP BY ALL),
c AS (SELECT *, date_diff('day', CAST(posted_at AS DATE), DATE '2025-12-31') AS age,
             sum(a) OVER (PARTITION BY entity_id, counterparty_id ORDER BY posted_at, voucher_id, line_id ROWS UNBOUNDED PRECEDING) AS charged
      FROM j WHERE a > 0),
o AS (SELECT entity_id, counterparty_id, age, greatest(0, least(a, charged - paid)) AS still_open FROM c JOIN s USING (entity_id, counterparty_id)),
g AS (SELECT entity_id, counterparty_id, coalesce(sum(still_open) FILTER (age <= 30), 0) AS a1, coalesce(sum(still_open) FILTER (age BETWEEN 31 AND 60), 0) AS a2,
             coalesce(sum(still_open) FILTER (age BETWEEN 61 AND 90), 0) AS a3, coalesce(sum(still_open) FILTER (age > 90), 0) AS a4 FROM o GROUP BY ALL)
SELECT s.entity_id, s.counterparty_id, m.name, a1::DECIMAL(28,2) AS days_0_30, a2::DECIMAL(28,2) AS days_31_60,
       a3::DECIMAL(28,2) AS days_61_90, a4::DECIMAL(28,2) AS over_90, s.balance::DECIMAL(28,2) AS balance
FROM s JOIN g USING (entity_id, counterparty_id)
LEFT JOIN master m ON m.entity_id = s.entity_id AND m.counterparty_id = s.counterparty_id
WHERE s.balance > 0
