-- Registry rows whose r1 or r2 is NULL or not a listed file.
WITH listed AS (
  SELECT path, length, modification_time FROM (
    SELECT path, length, modification_time,
           row_number() OVER (PARTITION BY path ORDER BY modification_time DESC, length DESC) AS rn
    FROM read_files
    WHERE regexp_matches(path, '[.](fastq|fq)[.]gz$')
      AND NOT regexp_matches(regexp_replace(path, '^file:', ''), '(^|/)[_.]')
  ) WHERE rn = 1 AND length > 0
),
paths AS (SELECT regexp_replace(path, '^file:', '') AS p FROM listed),
flags AS (
  SELECT sample, processed,
         r1 IS NULL OR r1 NOT IN (SELECT p FROM paths) AS r1_missing,
         r2 IS NULL OR r2 NOT IN (SELECT p FROM paths) AS r2_missing
  FROM sample_registry
)
SELECT * FROM flags WHERE r1_missing OR r2_missing
