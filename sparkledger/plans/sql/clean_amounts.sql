-- Every line with null amounts as 0.00.
SELECT line_id, voucher_id, coalesce(debit, 0)::DECIMAL(18,2) AS debit, coalesce(credit, 0)::DECIMAL(18,2) AS credit FROM ledger_lines
