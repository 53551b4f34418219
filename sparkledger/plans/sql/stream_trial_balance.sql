-- Totals after the line stream is drained equal the trial balance's.
SELECT entity_id, account_code, debit_total, credit_total, balance FROM ({{trial_balance}})
