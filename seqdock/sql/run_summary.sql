-- Distinct attempts, successes and failures per run.
WITH attempts AS (SELECT DISTINCT run_id, sample, success, exit_code, error, started_at, finished_at FROM outcomes)
SELECT run_id, count(*) AS attempted, count(*) FILTER (WHERE success) AS succeeded,
       count(*) FILTER (WHERE NOT success) AS failed
FROM attempts GROUP BY run_id
