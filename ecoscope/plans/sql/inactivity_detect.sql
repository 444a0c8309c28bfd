-- First stalled sample per run: idle CPU since the previous sample and idle or unknown I/O.
WITH s AS (SELECT DISTINCT run_id, ts, cpu_seconds, io_bytes FROM resource_samples),
d AS (
  SELECT run_id, ts,
         cpu_seconds - lag(cpu_seconds) OVER (PARTITION BY run_id ORDER BY ts) AS cpu_delta,
         io_bytes - lag(io_bytes) OVER (PARTITION BY run_id ORDER BY ts) AS io_delta
  FROM s),
st AS (
  SELECT * FROM d
  WHERE cpu_delta >= 0 AND cpu_delta < 1
    AND (io_delta IS NULL OR (io_delta >= 0 AND io_delta < 1000000)))
SELECT run_id, ts, cpu_delta, io_delta FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY ts) AS rn FROM st) WHERE rn = 1
