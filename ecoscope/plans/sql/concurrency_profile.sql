-- Runs alive at every minute of each evaluation, counted by brute force.
WITH r AS (SELECT DISTINCT run_id, evaluation, started_at, ended_at FROM test_runs WHERE started_at IS NOT NULL),
b AS (SELECT evaluation, min(date_trunc('minute', started_at)) AS t0,
             max(date_trunc('minute', coalesce(ended_at, started_at))) AS t1 FROM r GROUP BY evaluation),
g AS (SELECT evaluation, unnest(generate_series(t0, t1, INTERVAL 1 MINUTE)) AS minute FROM b)
SELECT g.evaluation, g.minute,
       count(r.run_id) AS running
FROM g LEFT JOIN r
  ON r.evaluation = g.evaluation AND r.started_at <= g.minute AND (r.ended_at IS NULL OR r.ended_at > g.minute)
GROUP BY ALL
