-- The base chart: earliest load, canonical codes, classified, in code order.
WITH a AS (SELECT regexp_replace(trim(account_code), '\.0$', '') AS account_code, name FROM accounts
           WHERE loaded_at = (SELECT min(loaded_at) FROM accounts)),
b AS (SELECT account_code, min(name) AS name FROM a GROUP BY account_code),
m AS (SELECT *, CASE WHEN regexp_matches(split_part(account_code, '.', 1), '^[0-9]+$') THEN TRY_CAST(split_part(account_code, '.', 1) AS INTEGER) END AS main_code FROM b)
SELECT account_code, name, main_code, TRY_CAST(left(CAST(main_code AS VARCHAR), 2) AS INTEGER) AS group_code,
       TRY_CAST(left(CAST(main_code AS VARCHAR), 1) AS INTEGER) AS account_class,
       coalesce(main_code IN (103, 119, 122, 129, 158, 241, 244, 247, 257, 268, 278, 299, 322, 591), false) AS is_contra
FROM m ORDER BY main_code, account_code
