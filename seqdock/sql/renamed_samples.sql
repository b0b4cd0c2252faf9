-- Names that share read files, directly or through further names.
WITH RECURSIVE listed AS (
  SELECT regexp_replace(path, '^file:', '') AS path FROM read_files
  WHERE regexp_matches(path, '[.](fastq|fq)[.]gz$')
    AND NOT regexp_matches(regexp_replace(path, '^file:', ''), '(^|/)[_.]')
  GROUP BY read_files.path HAVING arg_max(length, (modification_time, length)) > 0
),
parsed AS (
  SELECT path, regexp_extract(path, '([^/]+)_R([12])[.](fastq|fq)[.]gz$', 1) AS sample,
         regexp_extract(path, '([^/]+)_R([12])[.](fastq|fq)[.]gz$', 2) AS mate
  FROM listed WHERE regexp_matches(path, '([^/]+)_R([12])[.](fastq|fq)[.]gz$')
),
paired AS (
  SELECT sample FROM parsed GROUP BY sample
  HAVING count(*) FILTER (WHERE mate = '1') = 1 AND count(*) FILTER (WHERE mate = '2') = 1
),
named AS (
  SELECT sample, path FROM parsed WHERE sample IN (SELECT sample FROM paired)
  UNION SELECT sample, unnest([r1, r2]) FROM manifest_rows
  UNION SELECT sample, unnest([r1, r2]) FROM sample_registry
),
links AS (
  SELECT DISTINCT a.sample AS a, b.sample AS b FROM named a JOIN named b ON a.path = b.path AND a.sample <> b.sample
),
reached AS (
  SELECT a AS sample, b AS other FROM links
  UNION
  SELECT r.sample, l.b FROM reached r JOIN links l ON l.a = r.other
)
SELECT sample, min(other) AS group_name, count(*) AS n_names,
       sample IN (SELECT sample FROM sample_registry) AS registered
FROM reached GROUP BY sample
