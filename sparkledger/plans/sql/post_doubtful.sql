-- Lines of accepted documents of the kinds 'doubtful_provision', 'doubtful_collection', 'doubtful_writeoff'.
SELECT entity_id, doc_id, voucher_id, line_no, posted_at, account_code, debit, credit
FROM ({{posting_lines}}) WHERE kind IN ('doubtful_provision', 'doubtful_collection', 'doubtful_writeoff')
