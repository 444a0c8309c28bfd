-- First classification stage of every distinct finished run.
SELECT run_id,
       CASE WHEN kill_reason IS NOT NULL THEN 'kill'
            WHEN exit_code = 0 THEN goal
            WHEN exit_code IN (134, 139) THEN 'crash'
            WHEN exit_code = 137 THEN 'kill'
            ELSE 'fail' END AS status,
       CASE WHEN kill_reason IS NOT NULL THEN kill_reason
            WHEN exit_code = 0 THEN NULL
            WHEN exit_code = 134 THEN 'abort'
            WHEN exit_code = 139 THEN 'segfault'
            WHEN exit_code = 137 THEN 'resource_limit'
            ELSE NULL END AS reason
FROM (SELECT DISTINCT run_id, goal, exit_code, kill_reason, ended_at FROM test_runs)
WHERE ended_at IS NOT NULL
