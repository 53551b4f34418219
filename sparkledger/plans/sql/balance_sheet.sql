-- Balance sheet lines of classes 1 to 5 with contra accounts subtracted.
WITH l AS (SELECT DISTINCT line_id, voucher_id, regexp_replace(trim(account_code), '\.0$', '') AS account_code, coalesce(debit, 0) AS debit, coalesce(credit, 0) AS credit, asset_id FROM ledger_lines),
j AS (SELECT l.*, v.entity_id, v.posted_at, v.source, v.description, v.counterparty_id FROM l JOIN ledger_vouchers v USING (voucher_id)),
jm AS (SELECT *, CASE WHEN regexp_matches(split_part(account_code, '.', 1), '^[0-9]+$') THEN TRY_CAST(split_part(account_code, '.', 1) AS INTEGER) END AS main_code FROM j),
jc AS (SELECT *, TRY_CAST(left(CAST(main_code AS VARCHAR), 1) AS INTEGER) AS cls FROM jm),
names AS (SELECT code AS account_code, arg_min(name, (loaded_at, name)) AS name FROM (SELECT regexp_replace(trim(account_code), '\.0$', '') AS code, name, loaded_at FROM accounts) GROUP BY code),
b AS (SELECT entity_id, account_code, any_value(main_code) AS m, any_value(cls) AS cls, sum(debit) - sum(credit) AS bal
      FROM jc WHERE cls BETWEEN 1 AND 5 GROUP BY entity_id, account_code),
s AS (SELECT *, m IN (103, 119, 122, 129, 158, 241, 244, 247, 257, 268, 278, 299) AS ca, m IN (322, 591) AS cf FROM b),
t AS (SELECT entity_id, account_code, cls AS account_class,
        CASE WHEN cls <= 2 THEN 'assets' WHEN cls <= 4 THEN 'liabilities' ELSE 'equity' END AS section,
        (ca OR cf) AS is_contra,
        CASE WHEN ca THEN -bal WHEN cf THEN abs(bal) WHEN cls <= 2 THEN bal ELSE -bal END AS shown FROM s)
SELECT entity_id, account_code, account_class::INTEGER AS account_class, section, is_contra, shown::DECIMAL(28,2) AS shown,
       (CASE WHEN is_contra THEN -shown ELSE shown END)::DECIMAL(28,2) AS signed
FROM t WHERE shown <> 0 OR is_contra
