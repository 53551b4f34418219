-- Class subtotals of the balance sheet, both sides, their gap and working capital.
WITH l AS (SELECT DISTINCT line_id, voucher_id, regexp_replace(trim(account_code), '\.0$', '') AS account_code, coalesce(debit, 0) AS debit, coalesce(credit, 0) AS credit, asset_id FROM ledger_lines),
j AS (SELECT l.*, v.entity_id, v.posted_at, v.source, v.description, v.counterparty_id FROM l JOIN ledger_vouchers v USING (voucher_id)),
jm AS (SELECT *, CASE WHEN regexp_matches(split_part(account_code, '.', 1), '^[0-9]+$') THEN TRY_CAST(split_part(account_code, '.', 1) AS INTEGER) END AS main_code FROM j),
jc AS (SELECT *, TRY_CAST(left(CAST(main_code AS VARCHAR), 1) AS INTEGER) AS cls FROM jm),
names AS (SELECT code AS account_code, arg_min(name, (loaded_at, name)) AS name FROM (SELECT regexp_replace(trim(account_code), '\.0$', '') AS code, name, loaded_at FROM accounts) GROUP BY code),
b AS (SELECT entity_id, account_code, any_value(main_code) AS m, any_value(cls) AS cls, sum(debit) - sum(credit) AS bal
      FROM jc WHERE cls BETWEEN 1 AND 5 GROUP BY entity_id, account_code),
s AS (SELECT *, CASE WHEN m IN (103, 119, 122, 129, 158, 241, 244, 247, 257, 268, 278, 299) THEN bal
                     WHEN m IN (322, 591) THEN -abs(bal) WHEN cls <= 2 THEN bal ELSE -bal END AS signed FROM b),
t AS (SELECT entity_id, sum(signed) FILTER (cls = 1) AS c1, sum(signed) FILTER (cls = 2) AS c2, sum(signed) FILTER (cls = 3) AS c3,
             sum(signed) FILTER (cls = 4) AS c4, sum(signed) FILTER (cls = 5) AS c5 FROM s GROUP BY entity_id),
z AS (SELECT entity_id, coalesce(c1, 0) AS c1, coalesce(c2, 0) AS c2, coalesce(c3, 0) AS c3, coalesce(c4, 0) AS c4, coalesce(c5, 0) AS c5 FROM t)
SELECT entity_id, c1::DECIMAL(28,2) AS class1, c2::DECIMAL(28,2) AS class2, c3::DECIMAL(28,2) AS class3,
       c4::DECIMAL(28,2) AS class4, c5::DECIMAL(28,2) AS class5, (c1 + c2)::DECIMAL(28,2) AS asset_total,
       (c3 + c4 + c5)::DECIMAL(28,2) AS funding_total, (c1 + c2 - c3 - c4 - c5)::DECIMAL(28,2) AS gap,
       abs(c1 + c2 - c3 - c4 - c5) < 0.01 AS balanced, (c1 - c3)::DECIMAL(28,2) AS working_capital
FROM z
