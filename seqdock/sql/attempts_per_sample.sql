-- Per sample: attempts, failures, first attempt, first success, last exit code.
WITH attempts AS (SELECT DISTINCT run_id, sample, success, exit_code, error, started_at, finished_at FROM outcomes),
last AS (
  SELECT sample, exit_code, row_number() OVER (
    PARTITION BY sample ORDER BY started_at DESC, finished_at DESC, success DESC, exit_code DESC NULLS LAST) AS rn
  FROM attempts
)
SELECT a.sample, count(*) AS n_attempts, count(*) FILTER (WHERE NOT success) AS n_failed,
       min(started_at) AS first_attempt, min(finished_at) FILTER (WHERE success) AS first_success,
       any_value(l.exit_code) AS last_exit_code
FROM attempts a JOIN last l ON l.sample = a.sample AND l.rn = 1
GROUP BY a.sample
