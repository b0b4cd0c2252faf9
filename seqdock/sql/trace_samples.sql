-- Every sample name found in any table, with what each table says of it.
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
attempts AS (SELECT DISTINCT * FROM outcomes),
names AS (
  SELECT sample FROM groups UNION SELECT sample FROM manifest_rows UNION SELECT sample FROM sample_registry
  UNION SELECT sample FROM work_keys UNION SELECT sample FROM outcomes
)
SELECT n.sample, (SELECT max(pair_status) FROM groups g WHERE g.sample = n.sample) AS pair_status,
       (SELECT count(DISTINCT sheet) FROM manifest_rows m WHERE m.sample = n.sample) AS n_sheets,
       n.sample IN (SELECT sample FROM sample_registry) AS registered,
       n.sample IN (SELECT sample FROM work_keys) AS queued,
       CASE WHEN n.sample NOT IN (SELECT sample FROM sample_registry) THEN NULL
            WHEN n.sample IN (SELECT sample FROM outcomes WHERE success) THEN TRUE
            ELSE (SELECT max(processed) FROM sample_registry r WHERE r.sample = n.sample) END AS processed,
       (SELECT count(*) FROM attempts a WHERE a.sample = n.sample) AS n_attempts,
       (SELECT count(*) FROM attempts a WHERE a.sample = n.sample AND NOT success) AS n_failed,
       (SELECT max(started_at) FROM outcomes o WHERE o.sample = n.sample) AS last_attempt
FROM names n WHERE n.sample IS NOT NULL
