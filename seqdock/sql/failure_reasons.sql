-- Failed attempts per exit code and first line of the error.
WITH attempts AS (SELECT DISTINCT run_id, sample, success, exit_code, error, started_at, finished_at FROM outcomes)
SELECT exit_code, regexp_replace(regexp_extract(error, '^([^\n]*)', 1), '^\s+|\s+$', '', 'g') AS reason,
       count(*) AS n_attempts, count(DISTINCT sample) AS n_samples
FROM attempts WHERE NOT success GROUP BY 1, 2
