-- The loaded journal: each distinct line with a header, canonical code, zero-filled amounts and fiscal year.
WITH l AS (SELECT DISTINCT line_id, voucher_id, regexp_replace(trim(account_code), '\.0$', '') AS account_code, coalesce(debit, 0) AS debit, coalesce(credit, 0) AS credit, asset_id FROM ledger_lines)
SELECT l.line_id, l.voucher_id, v.entity_id, v.posted_at, v.recorded_at, l.account_code, l.debit::DECIMAL(18,2) AS debit,
       l.credit::DECIMAL(18,2) AS credit, l.asset_id, v.counterparty_id, v.source, v.description,
       coalesce(upper(trim(v.currency)), 'TRY') AS currency, coalesce(v.fx_rate, 1)::DECIMAL(18,6) AS fx_rate,
       CAST(year(v.posted_at) AS INTEGER) AS fiscal_year
FROM l JOIN ledger_vouchers v USING (voucher_id)
