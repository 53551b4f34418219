-- The current counterparty master.
SELECT * FROM ({{counterparty_master}})
