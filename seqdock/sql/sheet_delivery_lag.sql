-- When each run folder's files had landed and when its sheets arrived.
WITH listed AS (
  SELECT path, length, modification_time FROM (
    SELECT path, length, modification_time,
           row_number() OVER (PARTITION BY path ORDER BY modification_time DESC, length DESC) AS rn
    FROM read_files
    WHERE regexp_matches(path, '[.](fastq|fq)[.]gz$')
      AND NOT regexp_matches(regexp_replace(path, '^file:', ''), '(^|/)[_.]')
  ) WHERE rn = 1 AND length > 0
),
files AS (
  SELECT split_part(substr(path, 25), '/', 1) AS run_folder, modification_time AS t
  FROM listed WHERE starts_with(path, 'file:/data/seq/incoming/') AND contains(substr(path, 25), '/')
),
landed AS (SELECT run_folder, quantile_disc(t, 0.5) AS landed FROM files GROUP BY run_folder),
lines AS (
  SELECT split_part(m.sheet, '/', 2) AS run_folder, m.sheet, (SELECT min(ingested_at) FROM line_ingests i WHERE i.row_id = m.row_id) AS t
  FROM manifest_rows m WHERE starts_with(m.sheet, 'sheets/')
),
sheets AS (SELECT run_folder, sheet, max(t) AS arrived, count(*) FILTER (WHERE t IS NULL) AS n_missing FROM lines GROUP BY ALL)
SELECT coalesce(l.run_folder, s.run_folder) AS run_folder, s.sheet, l.landed, s.arrived, coalesce(s.n_missing, 0) AS n_missing,
       (epoch_us(s.arrived) - epoch_us(l.landed)) / 3.6e9 AS hours
FROM landed l FULL JOIN sheets s ON s.run_folder = l.run_folder
