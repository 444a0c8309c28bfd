-- Each CI job's environment entries and its build's metadata entries.
WITH j AS (SELECT meta_data, unnest(jobs) AS job FROM ci_builds)
SELECT job.id AS job_id, 'env' AS scope, e.key AS key, e.value AS value
FROM j, unnest(map_entries(job.env)) AS t(e)
UNION ALL
SELECT job.id AS job_id, 'meta' AS scope, m.key AS key, m.value AS value
FROM j, unnest(map_entries(meta_data)) AS t(m)
