-- One row of policy flags and time multiplier per listed package, names as stored.
WITH p AS (SELECT DISTINCT list_name, package, value FROM policy_lists),
f AS (
  SELECT package,
         bool_or(list_name = 'skip') AS skip,
         bool_or(list_name = 'skip_trace') AS skip_trace,
         bool_or(list_name IN ('important', 'external_stdlib')) AS important,
         bool_or(list_name = 'load_only') AS load_only,
         bool_or(list_name = 'external_stdlib') AS ext,
         max(CASE WHEN list_name = 'slow' AND regexp_matches(trim(value, E' \t\n\r'), '^[0-9]+x$')
                  THEN CAST(regexp_extract(trim(value, E' \t\n\r'), '^([0-9]+)x$', 1) AS INTEGER) END) AS slow
  FROM p GROUP BY package)
SELECT package, skip, skip_trace, important, load_only,
       CAST(coalesce(slow, CASE WHEN ext THEN 2 END) AS INTEGER) AS multiplier
FROM f
