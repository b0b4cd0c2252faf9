-- The registry with the flag set for every sample with a successful attempt.
WITH view AS (
  SELECT r.sample, r.runtype, r.genome_size, r.species, r.r1, r.r2,
         CASE WHEN s.sample IS NOT NULL THEN TRUE ELSE r.processed END AS processed, r.extra
  FROM sample_registry r
  LEFT JOIN (SELECT DISTINCT sample FROM outcomes WHERE success) s ON s.sample = r.sample
)
SELECT * FROM view
