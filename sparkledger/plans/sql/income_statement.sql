-- The seventeen income statement measures per entity; tax 22% half-up on a pretax profit.
WITH l AS (SELECT DISTINCT line_id, voucher_id, regexp_replace(trim(account_code), '\.0$', '') AS account_code, coalesce(debit, 0) AS debit, coalesce(credit, 0) AS credit, asset_id FROM ledger_lines),
j AS (SELECT l.*, v.entity_id, v.posted_at, v.source, v.description, v.counterparty_id FROM l JOIN ledger_vouchers v USING (voucher_id)),
jm AS (SELECT *, CASE WHEN regexp_matches(split_part(account_code, '.', 1), '^[0-9]+$') THEN TRY_CAST(split_part(account_code, '.', 1) AS INTEGER) END AS main_code FROM j),
jc AS (SELECT *, TRY_CAST(left(CAST(main_code AS VARCHAR), 1) AS INTEGER) AS cls FROM jm),
names AS (SELECT code AS account_code, arg_min(name, (loaded_at, name)) AS name FROM (SELECT regexp_replace(trim(account_code), '\.0$', '') AS code, name, loaded_at FROM accounts) GROUP BY code),
pm AS (SELECT entity_id, main_code, sum(credit - debit) AS b FROM jm GROUP BY ALL),
m AS (SELECT entity_id,
  coalesce(sum(b) FILTER (main_code = 600), 0) AS gross_sales,
  coalesce(sum(abs(b)) FILTER (main_code IN (610, 611, 612)), 0) AS sales_deductions,
  coalesce(sum(abs(b)) FILTER (main_code = 621), 0) AS cogs,
  coalesce(sum(abs(b)) FILTER (main_code = 631), 0) AS marketing,
  coalesce(sum(abs(b)) FILTER (main_code = 632), 0) AS administration,
  coalesce(sum(b) FILTER (main_code BETWEEN 642 AND 649), 0) AS other_income,
  coalesce(sum(abs(b)) FILTER (main_code BETWEEN 653 AND 659), 0) AS other_expense,
  coalesce(sum(abs(b)) FILTER (main_code IN (660, 661)), 0) AS finance_expense,
  coalesce(sum(b) FILTER (main_code IN (671, 672, 679)), 0) AS extraordinary_income,
  coalesce(sum(abs(b)) FILTER (main_code IN (680, 681, 689)), 0) AS extraordinary_expense
  FROM pm GROUP BY entity_id),
x AS (SELECT *, gross_sales - sales_deductions AS net_sales FROM m),
y AS (SELECT *, net_sales - cogs AS gross_profit FROM x),
z AS (SELECT *, gross_profit - marketing - administration AS operating_profit FROM y),
o AS (SELECT *, operating_profit + other_income - other_expense - finance_expense AS ordinary_profit FROM z),
p AS (SELECT *, ordinary_profit + extraordinary_income - extraordinary_expense AS pretax_profit FROM o),
t AS (SELECT *, CASE WHEN pretax_profit > 0 THEN floor((CAST(round(pretax_profit * 100) AS HUGEINT) * 22 + 50) / 100) / 100 ELSE 0 END AS tax FROM p)
SELECT entity_id, gross_sales::DECIMAL(28,2) AS gross_sales, sales_deductions::DECIMAL(28,2) AS sales_deductions,
  net_sales::DECIMAL(28,2) AS net_sales, cogs::DECIMAL(28,2) AS cogs, gross_profit::DECIMAL(28,2) AS gross_profit,
  marketing::DECIMAL(28,2) AS marketing, administration::DECIMAL(28,2) AS administration,
  operating_profit::DECIMAL(28,2) AS operating_profit, other_income::DECIMAL(28,2) AS other_income,
  other_expense::DECIMAL(28,2) AS other_expense, finance_expense::DECIMAL(28,2) AS finance_expense,
  ordinary_profit::DECIMAL(28,2) AS ordinary_profit, extraordinary_income::DECIMAL(28,2) AS extraordinary_income,
  extraordinary_expense::DECIMAL(28,2) AS extraordinary_expense, pretax_profit::DECIMAL(28,2) AS pretax_profit,
  tax::DECIMAL(28,2) AS tax, (pretax_profit - tax)::DECIMAL(28,2) AS net_profit
FROM t
