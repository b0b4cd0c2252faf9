-- Pending samples of the view with five or more failed attempts, and their latest error.
WITH attempts AS (SELECT DISTINCT run_id, sample, success, exit_code, error, started_at, finished_at FROM outcomes), view AS (
  SELECT r.sample, r.runtype, r.genome_size, r.species, r.r1, r.r2,
         CASE WHEN s.sample IS NOT NULL THEN TRUE ELSE r.processed END AS processed, r.extra
  FROM sample_registry r
  LEFT JOIN (SELECT DISTINCT sample FROM outcomes WHERE success) s ON s.sample = r.sample
),
fails AS (
  SELECT sample, error, started_at,
         count(*) OVER (PARTITION BY sample) AS n_failed,
         row_number() OVER (PARTITION BY sample ORDER BY started_at DESC, finished_at DESC, error DESC NULLS LAST) AS rn
  FROM attempts WHERE NOT success
)
SELECT v.sample, v.species, f.n_failed, f.error AS last_error, f.started_at AS last_failure
FROM view v JOIN fails f ON f.sample = v.sample AND f.rn = 1
WHERE NOT v.processed AND f.n_failed >= 5
