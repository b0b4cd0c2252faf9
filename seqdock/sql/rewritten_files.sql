-- Paths with several distinct (length, time) states: count, first and last time, last length.
WITH states AS (SELECT DISTINCT path, length, modification_time FROM read_files),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY modification_time DESC, length DESC) AS rn,
         count(*) OVER (PARTITION BY path) AS n_versions,
         min(modification_time) OVER (PARTITION BY path) AS first_time
  FROM states
)
SELECT path, n_versions, first_time, modification_time AS last_time, length AS last_length
FROM ranked WHERE rn = 1 AND n_versions > 1
