-- Lines of accepted documents of the kinds 'prepaid_expense', 'accrued_expense', 'deferred_income', 'accrued_income'.
SELECT entity_id, doc_id, voucher_id, line_no, posted_at, account_code, debit, credit
FROM ({{posting_lines}}) WHERE kind IN ('prepaid_expense', 'accrued_expense', 'deferred_income', 'accrued_income')
