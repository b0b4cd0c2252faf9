-- Listed files, bytes and distinct parsed sample names per UTC modification date.
WITH listed AS (
  SELECT path, length, modification_time FROM (
    SELECT path, length, modification_time,
           row_number() OVER (PARTITION BY path ORDER BY modification_time DESC, length DESC) AS rn
    FROM read_files
    WHERE regexp_matches(path, '[.](fastq|fq)[.]gz$')
      AND NOT regexp_matches(regexp_replace(path, '^file:', ''), '(^|/)[_.]')
  ) WHERE rn = 1 AND length > 0
)
SELECT CAST(timezone('UTC', modification_time) AS DATE) AS day, count(*) AS n_files, sum(length) AS n_bytes,
       count(DISTINCT CASE WHEN regexp_matches(path, '([^/]+)_R([12])[.](fastq|fq)[.]gz$') THEN regexp_extract(path, '([^/]+)_R([12])[.](fastq|fq)[.]gz$', 1) END) AS n_samples
FROM listed GROUP BY 1
