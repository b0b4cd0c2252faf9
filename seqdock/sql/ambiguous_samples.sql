-- Samples a mate of which has several listed files, with all of their paths.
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
)
SELECT g.sample, g.n_r1, g.n_r2, list_sort(list(p.local_path)) AS paths
FROM groups g JOIN parsed p ON p.sample = g.sample
WHERE g.pair_status = 'ambiguous'
GROUP BY g.sample, g.n_r1, g.n_r2
