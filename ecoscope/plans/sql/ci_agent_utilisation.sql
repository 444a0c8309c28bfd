-- Busy seconds, job counts and failed jobs per CI agent and day of job start, over all builds.
WITH j AS (SELECT unnest(jobs) AS job FROM ci_builds),
t AS (
  SELECT job.agent.name AS agent, job.state AS state, job.step_key AS step_key,
         CASE WHEN regexp_matches(job.started_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?| [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)$')
              THEN TRY_CAST(regexp_replace(replace(job.started_at, 'T', ' '), 'Z$', '') AS TIMESTAMP) END AS s,
         CASE WHEN regexp_matches(job.finished_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?| [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)$')
              THEN TRY_CAST(regexp_replace(replace(job.finished_at, 'T', ' '), 'Z$', '') AS TIMESTAMP) END AS f
  FROM j)
SELECT agent, CAST(s AS DATE) AS day, count(*) AS n_jobs,
       sum((epoch_ms(f) - epoch_ms(s)) / 1000.0) AS busy_seconds,
       count(*) FILTER (WHERE state IN ('failed', 'broken')) AS n_failed
FROM t
WHERE step_key IS NOT NULL AND s IS NOT NULL AND f IS NOT NULL AND agent IS NOT NULL
GROUP BY ALL
