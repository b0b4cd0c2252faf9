-- Per paired sample: each mate's file time and the hours between them.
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
         max(modification_time) FILTER (WHERE mate = '2') AS r2_time
  FROM parsed GROUP BY sample
)
SELECT sample, r1, r2, r1_time, r2_time,
       abs(epoch_us(r2_time) - epoch_us(r1_time)) / 3.6e9 AS gap_hours,
       CASE WHEN r2_time > r1_time THEN '1' WHEN r2_time < r1_time THEN '2' ELSE 'same' END AS first_mate
FROM groups WHERE n_r1 = 1 AND n_r2 = 1
