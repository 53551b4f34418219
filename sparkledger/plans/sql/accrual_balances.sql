-- Non-zero prepaid, accrued and deferred balances with category and label.
WITH l AS (SELECT DISTINCT line_id, voucher_id, regexp_replace(trim(account_code), '\.0$', '') AS account_code, coalesce(debit, 0) AS debit, coalesce(credit, 0) AS credit, asset_id FROM ledger_lines),
j AS (SELECT l.*, v.entity_id, v.posted_at, v.source, v.description, v.counterparty_id FROM l JOIN ledger_vouchers v USING (voucher_id)),
jm AS (SELECT *, CASE WHEN regexp_matches(split_part(account_code, '.', 1), '^[0-9]+$') THEN TRY_CAST(split_part(account_code, '.', 1) AS INTEGER) END AS main_code FROM j),
jc AS (SELECT *, TRY_CAST(left(CAST(main_code AS VARCHAR), 1) AS INTEGER) AS cls FROM jm),
names AS (SELECT code AS account_code, arg_min(name, (loaded_at, name)) AS name FROM (SELECT regexp_replace(trim(account_code), '\.0$', '') AS code, name, loaded_at FROM accounts) GROUP BY code),
b AS (SELECT entity_id, account_code, any_value(main_code) AS m, sum(debit - credit) AS bal FROM jc
      WHERE main_code IN (180, 280, 181, 281, 380, 480, 381, 481) GROUP BY entity_id, account_code HAVING sum(debit - credit) <> 0)
SELECT entity_id, account_code, coalesce(n.name, account_code) AS label,
       CASE WHEN m IN (180, 280) THEN 'prepaid_expense' WHEN m IN (181, 281) THEN 'accrued_income'
            WHEN m IN (380, 480) THEN 'deferred_income' ELSE 'accrued_expense' END AS category,
       bal::DECIMAL(28,2) AS balance
FROM b LEFT JOIN names n USING (account_code)
