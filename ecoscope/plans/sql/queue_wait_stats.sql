-- Queue waiting time per evaluation, configuration and hour of queueing.
SELECT evaluation, configuration, date_trunc('hour', queued_at) AS hour,
       count(*) AS n,
       count(*) FILTER (WHERE started_at IS NULL) AS n_waiting,
       avg(epoch_us(started_at) - epoch_us(queued_at)) / 1e6 AS mean_wait,
       max(epoch_us(started_at) - epoch_us(queued_at)) / 1e6 AS max_wait
FROM (SELECT DISTINCT run_id, evaluation, configuration, queued_at, started_at FROM test_runs)
GROUP BY ALL
