-- Pending samples of the view by wait since their files landed, as of the last observation.
WITH listed AS (
  SELECT path, length, modification_time FROM (
    SELECT path, length, modification_time,
           row_number() OVER (PARTITION BY path ORDER BY modification_time DESC, length DESC) AS rn
    FROM read_files
    WHERE regexp_matches(path, '[.](fastq|fq)[.]gz$')
      AND NOT regexp_matches(regexp_replace(path, '^file:', ''), '(^|/)[_.]')
  ) WHERE rn = 1 AND length > 0
), view AS (
  SELECT r.sample, r.runtype, r.genome_size, r.species, r.r1, r.r2,
         CASE WHEN s.sample IS NOT NULL THEN TRUE ELSE r.processed END AS processed, r.extra
  FROM sample_registry r
  LEFT JOIN (SELECT DISTINCT sample FROM outcomes WHERE success) s ON s.sample = r.sample
),
since AS (
  SELECT v.sample, min(l.modification_time) AS t
  FROM view v JOIN listed l
    ON regexp_replace(l.path, '^file:', '') = v.r1 OR regexp_replace(l.path, '^file:', '') = v.r2
  WHERE NOT v.processed GROUP BY v.sample
),
aged AS (
  SELECT v.sample, s.t,
         (epoch_us((SELECT max(modification_time) FROM read_files)) - epoch_us(s.t)) / 86400e6 AS days
  FROM view v LEFT JOIN since s ON s.sample = v.sample WHERE NOT v.processed
)
SELECT CASE WHEN t IS NULL THEN 'no_files' WHEN days < 1 THEN '<1d' WHEN days < 7 THEN '1-7d'
            WHEN days < 30 THEN '7-30d' ELSE '>=30d' END AS bucket, count(*) AS n_samples
FROM aged GROUP BY 1
