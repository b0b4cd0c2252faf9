-- Stored-pending samples without a success row, with their attempts so far.
WITH attempts AS (SELECT DISTINCT run_id, sample, success, exit_code, error, started_at, finished_at FROM outcomes),
per AS (SELECT sample, count(*) AS n FROM attempts GROUP BY sample)
SELECT r.sample, r.runtype, r.genome_size, r.species, r.r1, r.r2, r.processed, r.extra,
       coalesce(p.n, 0) AS n_failed_attempts
FROM sample_registry r LEFT JOIN per p ON p.sample = r.sample
WHERE NOT r.processed AND NOT EXISTS (SELECT 1 FROM outcomes o WHERE o.sample = r.sample AND o.success)
