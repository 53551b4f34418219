-- Every distinct raw code in the lines, classified.
WITH r AS (SELECT DISTINCT account_code AS raw_code FROM ledger_lines),
c AS (SELECT raw_code, regexp_replace(trim(raw_code), '\.0$', '') AS code FROM r),
m AS (SELECT *, CASE WHEN regexp_matches(split_part(code, '.', 1), '^[0-9]+$') THEN TRY_CAST(split_part(code, '.', 1) AS INTEGER) END AS main_code FROM c)
SELECT raw_code, code, main_code, TRY_CAST(left(CAST(main_code AS VARCHAR), 2) AS INTEGER) AS group_code,
       TRY_CAST(left(CAST(main_code AS VARCHAR), 1) AS INTEGER) AS account_class,
       coalesce(main_code IN (103, 119, 122, 129, 158, 241, 244, 247, 257, 268, 278, 299, 322, 591), false) AS is_contra
FROM m
