-- Full outcome rows written two or more times.
SELECT run_id, sample, started_at, count(*) AS n_copies FROM outcomes
GROUP BY run_id, sample, success, exit_code, error, started_at, finished_at HAVING count(*) > 1
