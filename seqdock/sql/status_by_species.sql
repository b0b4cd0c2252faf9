-- Processed, unprocessed and unknown counts of the registry view per species.
WITH view AS (
  SELECT r.sample, r.runtype, r.genome_size, r.species, r.r1, r.r2,
         CASE WHEN s.sample IS NOT NULL THEN TRUE ELSE r.processed END AS processed, r.extra
  FROM sample_registry r
  LEFT JOIN (SELECT DISTINCT sample FROM outcomes WHERE success) s ON s.sample = r.sample
)
SELECT species, count(*) FILTER (WHERE processed) AS n_processed,
       count(*) FILTER (WHERE NOT processed) AS n_unprocessed,
       count(*) FILTER (WHERE processed IS NULL) AS n_unknown
FROM view GROUP BY species
