-- The master after the change stream is drained equals the batch master.
SELECT * FROM ({{counterparty_master}})
