-- Pending samples of the view in retry order with a gap-free rank.
WITH attempts AS (SELECT DISTINCT run_id, sample, success, exit_code, error, started_at, finished_at FROM outcomes), view AS (
  SELECT r.sample, r.runtype, r.genome_size, r.species, r.r1, r.r2,
         CASE WHEN s.sample IS NOT NULL THEN TRUE ELSE r.processed END AS processed, r.extra
  FROM sample_registry r
  LEFT JOIN (SELECT DISTINCT sample FROM outcomes WHERE success) s ON s.sample = r.sample
),
per AS (SELECT sample, count(*) AS n, max(started_at) AS last_attempt FROM attempts GROUP BY sample),
queue AS (
  SELECT v.sample, coalesce(p.n, 0) AS n_failed, p.last_attempt
  FROM view v LEFT JOIN per p ON p.sample = v.sample WHERE NOT v.processed
)
SELECT sample, n_failed, last_attempt,
       row_number() OVER (ORDER BY n_failed, last_attempt NULLS FIRST, sample) AS rank
FROM queue
