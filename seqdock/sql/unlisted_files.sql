-- Paths discovery ignores, with the first reason that applies and their observation count.
SELECT path, reason, n_rows FROM (
  SELECT path, n_rows,
         CASE WHEN regexp_matches(regexp_replace(path, '^file:', ''), '(^|/)[_.]') THEN 'hidden'
              WHEN length = 0 THEN 'empty'
              WHEN NOT regexp_matches(path, '([^/]+)_R([12])[.](fastq|fq)[.]gz$') THEN 'not_read_file' END AS reason
  FROM (
    SELECT path, length,
           row_number() OVER (PARTITION BY path ORDER BY modification_time DESC, length DESC) AS rn,
           count(*) OVER (PARTITION BY path) AS n_rows
    FROM read_files
  ) WHERE rn = 1
) WHERE reason IS NOT NULL
