-- Brute-force periodic COGS: each stock count against every 153 line of its entity.
WITH l AS (SELECT DISTINCT line_id, voucher_id, regexp_replace(trim(account_code), '\.0$', '') AS account_code, coalesce(debit, 0) AS debit, coalesce(credit, 0) AS credit, asset_id FROM ledger_lines),
j AS (SELECT l.*, v.entity_id, v.posted_at, v.source, v.description, v.counterparty_id FROM l JOIN ledger_vouchers v USING (voucher_id)),
jm AS (SELECT *, CASE WHEN regexp_matches(split_part(account_code, '.', 1), '^[0-9]+$') THEN TRY_CAST(split_part(account_code, '.', 1) AS INTEGER) END AS main_code FROM j),
jc AS (SELECT *, TRY_CAST(left(CAST(main_code AS VARCHAR), 1) AS INTEGER) AS cls FROM jm),
names AS (SELECT code AS account_code, arg_min(name, (loaded_at, name)) AS name FROM (SELECT regexp_replace(trim(account_code), '\.0$', '') AS code, name, loaded_at FROM accounts) GROUP BY code),
c AS (SELECT DISTINCT ON (doc_id) doc_id, entity_id, posted_at, period_start, amount FROM source_docs
      WHERE kind = 'stock_count' AND period_start IS NOT NULL AND amount IS NOT NULL),
s AS (SELECT entity_id, posted_at, debit, credit FROM jc WHERE main_code = 153),
v AS (SELECT c.doc_id, c.entity_id, c.amount,
             coalesce(sum(s.debit - s.credit) FILTER (s.posted_at < CAST(c.period_start AS TIMESTAMP)), 0) AS opening,
             coalesce(sum(s.debit) FILTER (s.posted_at >= CAST(c.period_start AS TIMESTAMP) AND s.posted_at <= c.posted_at), 0) AS purchases
      FROM c LEFT JOIN s ON s.entity_id = c.entity_id GROUP BY c.doc_id, c.entity_id, c.amount)
SELECT doc_id, entity_id, opening::DECIMAL(28,2) AS opening, purchases::DECIMAL(28,2) AS purchases, amount::DECIMAL(18,2) AS closing,
       (opening + purchases - amount)::DECIMAL(28,2) AS cogs
FROM v
