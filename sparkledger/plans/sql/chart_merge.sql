-- Later chart loads merged into the base load: existing names win; counts of added and present codes.
WITH a AS (SELECT regexp_replace(trim(account_code), '\.0$', '') AS code, name, loaded_at FROM accounts),
f AS (SELECT min(loaded_at) AS first FROM accounts),
base AS (SELECT code, min(name) AS name FROM a, f WHERE loaded_at = first GROUP BY code),
later AS (SELECT code, arg_min(name, (loaded_at, name)) AS name FROM a, f WHERE loaded_at > first GROUP BY code),
m AS (SELECT coalesce(b.code, l.code) AS account_code, coalesce(b.name, l.name) AS name,
             CASE WHEN b.code IS NULL THEN 'added' ELSE 'base' END AS origin, b.code IS NULL AS added, b.code IS NOT NULL AND l.code IS NOT NULL AS present
      FROM base b FULL OUTER JOIN later l ON b.code = l.code)
SELECT account_code, name, origin, (SELECT count(*) FILTER (added) FROM m) AS added_count, (SELECT count(*) FILTER (present) FROM m) AS present_count
FROM m
