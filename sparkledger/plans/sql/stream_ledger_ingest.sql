-- The journal after both streams are drained equals the batch load.
SELECT line_id, voucher_id, entity_id, posted_at, account_code, debit, credit, fiscal_year FROM ({{ledger_load}})
