-- Lines of accepted documents of the kinds 'note_receivable_renewal', 'note_to_bank', 'note_bank_collection', 'note_cash_collection', 'note_payable_renewal', 'note_endorsement'.
SELECT entity_id, doc_id, voucher_id, line_no, posted_at, account_code, debit, credit
FROM ({{posting_lines}}) WHERE kind IN ('note_receivable_renewal', 'note_to_bank', 'note_bank_collection', 'note_cash_collection', 'note_payable_renewal', 'note_endorsement')
