-- Lines of accepted documents of the kinds 'memo_open', 'memo_close'.
SELECT entity_id, doc_id, voucher_id, line_no, posted_at, account_code, debit, credit
FROM ({{posting_lines}}) WHERE kind IN ('memo_open', 'memo_close')
