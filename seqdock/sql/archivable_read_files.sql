-- Listed files that only processed samples name.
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
 view AS (
  SELECT r.sample, r.r1, r.r2, CASE WHEN s.sample IS NOT NULL THEN TRUE ELSE r.processed END AS processed
  FROM sample_registry r LEFT JOIN (SELECT DISTINCT sample FROM outcomes WHERE success) s ON s.sample = r.sample
)
SELECT l.path, l.length,
       (SELECT max(o.finished_at) FROM outcomes o JOIN view v ON v.sample = o.sample
        WHERE o.success AND 'file:' || v.r1 = l.path OR o.success AND 'file:' || v.r2 = l.path) AS last_success
FROM listed l
WHERE EXISTS (SELECT 1 FROM view v WHERE 'file:' || v.r1 = l.path OR 'file:' || v.r2 = l.path)
  AND NOT EXISTS (SELECT 1 FROM view v WHERE v.processed IS DISTINCT FROM TRUE
                  AND ('file:' || v.r1 = l.path OR 'file:' || v.r2 = l.path))
