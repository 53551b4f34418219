-- Lines after the document stream is drained: the batch posting's row-local lines.
SELECT entity_id, doc_id, voucher_id, line_no, posted_at, account_code, debit, credit FROM ({{posting_lines}})
