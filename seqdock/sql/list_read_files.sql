-- Listed read files: the latest observation of each read-file path, if not empty or hidden.
WITH listed AS (
  SELECT path, length, modification_time FROM (
    SELECT path, length, modification_time,
           row_number() OVER (PARTITION BY path ORDER BY modification_time DESC, length DESC) AS rn
    FROM read_files
    WHERE regexp_matches(path, '[.](fastq|fq)[.]gz$')
      AND NOT regexp_matches(regexp_replace(path, '^file:', ''), '(^|/)[_.]')
  ) WHERE rn = 1 AND length > 0
)
SELECT path, length, modification_time FROM listed
