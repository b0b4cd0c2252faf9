-- Per run folder: pairing status counts, registered and processed paired samples.
WITH listed AS (
  SELECT path, length, modification_time FROM (
    SELECT path, length, modification_time,
           row_number() OVER (PARTITION BY path ORDER BY modification_time DESC, length DESC) AS rn
    FROM read_files
    WHERE regexp_matches(path, '[.](fastq|fq)[.]gz$')
      AND NOT regexp_matches(regexp_replace(path, '^file:', ''), '(^|/)[_.]')
  ) WHERE rn = 1 AND length > 0
),
parsed AS (
  SELECT regexp_replace(path, '^file:', '') AS local_path, modification_time,
         regexp_extract(path, '([^/]+)_R([12])[.](fastq|fq)[.]gz$', 1) AS sample,
         regexp_extract(path, '([^/]+)_R([12])[.](fastq|fq)[.]gz$', 2) AS mate
  FROM listed WHERE regexp_matches(path, '([^/]+)_R([12])[.](fastq|fq)[.]gz$')
),
groups AS (
  SELECT sample,
         min(local_path) FILTER (WHERE mate = '1') AS r1,
         min(local_path) FILTER (WHERE mate = '2') AS r2,
         count(*) FILTER (WHERE mate = '1') AS n_r1,
         count(*) FILTER (WHERE mate = '2') AS n_r2,
         max(modification_time) FILTER (WHERE mate = '1') AS r1_time,
         max(modification_time) FILTER (WHERE mate = '2') AS r2_time,
         CASE WHEN count(*) FILTER (WHERE mate = '1') > 1 OR count(*) FILTER (WHERE mate = '2') > 1 THEN 'ambiguous'
              WHEN count(*) FILTER (WHERE mate = '1') = 1 AND count(*) FILTER (WHERE mate = '2') = 1 THEN 'paired'
              ELSE 'incomplete' END AS pair_status
  FROM parsed GROUP BY sample
),
discovered AS (
  SELECT sample, 'paired-end' AS runtype, CAST(NULL AS INTEGER) AS genome_size,
         CAST(NULL AS VARCHAR) AS species, r1, r2, CAST(NULL AS VARCHAR) AS extra
  FROM groups WHERE pair_status = 'paired'
), view AS (
  SELECT r.sample, r.runtype, r.genome_size, r.species, r.r1, r.r2,
         CASE WHEN s.sample IS NOT NULL THEN TRUE ELSE r.processed END AS processed, r.extra
  FROM sample_registry r
  LEFT JOIN (SELECT DISTINCT sample FROM outcomes WHERE success) s ON s.sample = r.sample
),
folders AS (
  SELECT DISTINCT p.sample, g.pair_status, split_part(substr(p.local_path, 20), '/', 1) AS run_folder
  FROM parsed p JOIN groups g ON g.sample = p.sample
  WHERE starts_with(p.local_path, '/data/seq/incoming/') AND contains(substr(p.local_path, 20), '/')
)
SELECT f.run_folder,
       count(*) FILTER (WHERE f.pair_status = 'paired') AS n_paired,
       count(*) FILTER (WHERE f.pair_status = 'incomplete') AS n_incomplete,
       count(*) FILTER (WHERE f.pair_status = 'ambiguous') AS n_ambiguous,
       count(*) FILTER (WHERE f.pair_status = 'paired' AND v.sample IS NOT NULL) AS n_registered,
       count(*) FILTER (WHERE f.pair_status = 'paired' AND v.processed) AS n_processed
FROM folders f LEFT JOIN view v ON v.sample = f.sample
WHERE f.run_folder IS NOT NULL GROUP BY f.run_folder
