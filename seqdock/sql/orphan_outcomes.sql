-- Attempts of names the registry does not hold.
WITH attempts AS (SELECT DISTINCT run_id, sample, success, exit_code, error, started_at, finished_at FROM outcomes)
SELECT sample, count(*) AS n_attempts, bool_or(success) AS any_success, min(started_at) AS first_attempt
FROM attempts a WHERE NOT EXISTS (SELECT 1 FROM sample_registry r WHERE r.sample = a.sample)
GROUP BY sample
