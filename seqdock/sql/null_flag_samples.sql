-- Registry rows with a NULL flag, with whether a success is recorded and their attempts.
WITH attempts AS (SELECT DISTINCT run_id, sample, success, exit_code, error, started_at, finished_at FROM outcomes),
per AS (SELECT sample, bool_or(success) AS any_success, count(*) AS n FROM attempts GROUP BY sample)
SELECT r.sample, r.species, coalesce(p.any_success, FALSE) AS has_success, coalesce(p.n, 0) AS n_attempts
FROM sample_registry r LEFT JOIN per p ON p.sample = r.sample
WHERE r.processed IS NULL
