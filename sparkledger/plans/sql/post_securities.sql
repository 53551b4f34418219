-- Lines of accepted documents of the kinds 'security_buy', 'security_sell'.
SELECT entity_id, doc_id, voucher_id, line_no, posted_at, account_code, debit, credit
FROM ({{posting_lines}}) WHERE kind IN ('security_buy', 'security_sell')
