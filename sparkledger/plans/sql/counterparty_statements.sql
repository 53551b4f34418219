-- Opening balance and movements of 2025 on receivable and payable accounts, with a running balance.
WITH l AS (SELECT DISTINCT line_id, voucher_id, regexp_replace(trim(account_code), '\.0$', '') AS account_code,
                  coalesce(debit, 0) AS debit, coalesce(credit, 0) AS credit FROM ledger_lines),
j AS (SELECT l.*, entity_id, counterparty_id, posted_at FROM l JOIN ledger_vouchers USING (voucher_id)
      WHERE account_code IN ('120', '121', '320', '321') AND counterparty_id IS NOT NULL AND posted_at < TIMESTAMP '2026-01-01'),
master AS ({{counterparty_master}}),
o AS (SELECT entity_id, counterparty_id, coalesce(sum(debit - credit) FILTER (posted_at < TIMESTAMP '2025-01-01'), 0) AS opening,
             count(*) FILTER (posted_at >= TIMESTAMP '2025-01-01') AS n FROM j GROUP BY ALL),
r AS (SELECT entity_id, counterparty_id, 0 AS seq, NULL AS line_id, NULL AS posted_at, NULL AS account_code, 0 AS debit, 0 AS credit, opening AS balance
      FROM o WHERE n > 0 OR opening <> 0
      UNION ALL
      SELECT entity_id, counterparty_id, row_number() OVER w, line_id, posted_at, account_code, debit, credit, opening + sum(debit - credit) OVER w
      FROM j JOIN o USING (entity_id, counterparty_id) WHERE posted_at >= TIMESTAMP '2025-01-01'
      WINDOW w AS (PARTITION BY entity_id, counterparty_id ORDER BY posted_at, voucher_id, line_id ROWS UNBOUNDED PRECEDING))
SELECT r.entity_id, r.counterparty_id, CAST(seq AS INTEGER) AS seq, m.name, line_id, posted_at, account_code,
       debit::DECIMAL(18,2) AS debit, credit::DECIMAL(18,2) AS credit, balance::DECIMAL(28,2) AS balance
FROM r LEFT JOIN master m ON m.entity_id = r.entity_id AND m.counterparty_id = r.counterparty_id
