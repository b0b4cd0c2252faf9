-- Hours from a sample's files landing to its first successful analysis.
WITH listed AS (
  SELECT path, length, modification_time FROM (
    SELECT path, length, modification_time,
           row_number() OVER (PARTITION BY path ORDER BY modification_time DESC, length DESC) AS rn
    FROM read_files
    WHERE regexp_matches(path, '[.](fastq|fq)[.]gz$')
      AND NOT regexp_matches(regexp_replace(path, '^file:', ''), '(^|/)[_.]')
  ) WHERE rn = 1 AND length > 0
),
arrival AS (
  SELECT r.sample, max(l.modification_time) AS arrived
  FROM sample_registry r JOIN listed l
    ON regexp_replace(l.path, '^file:', '') = r.r1 OR regexp_replace(l.path, '^file:', '') = r.r2
  GROUP BY r.sample
),
firsts AS (SELECT sample, min(finished_at) AS first_success FROM outcomes WHERE success GROUP BY sample)
SELECT a.sample, a.arrived, f.first_success,
       (epoch_us(f.first_success) - epoch_us(a.arrived)) / 3.6e9 AS hours
FROM arrival a JOIN firsts f ON f.sample = a.sample
