-- Lines of accepted documents of the kinds 'long_term_loan', 'debt_reclassification', 'severance_provision', 'long_term_repayment'.
SELECT entity_id, doc_id, voucher_id, line_no, posted_at, account_code, debit, credit
FROM ({{posting_lines}}) WHERE kind IN ('long_term_loan', 'debt_reclassification', 'severance_provision', 'long_term_repayment')
