-- Deliveries, first successes and samples still waiting, for each date.
WITH delivered AS (
  SELECT m.sample, min(i.ingested_at) AS at FROM manifest_rows m JOIN line_ingests i ON i.row_id = m.row_id
  WHERE m.sample IS NOT NULL GROUP BY m.sample
),
first_success AS (SELECT sample, min(finished_at) AS at FROM outcomes WHERE success GROUP BY sample),
samples AS (
  SELECT CAST(d.at AS DATE) AS came, CAST(CASE WHEN f.at IS NOT NULL THEN greatest(f.at, d.at) END AS DATE) AS went
  FROM delivered d LEFT JOIN first_success f ON f.sample = d.sample
  WHERE f.at IS NOT NULL OR d.sample NOT IN (SELECT sample FROM sample_registry WHERE processed)
),
dates AS (
  SELECT CAST(unnest(generate_series(min(came), greatest(max(came), max(went)), INTERVAL 1 day)) AS DATE) AS day FROM samples
)
SELECT day, (SELECT count(*) FROM samples WHERE came = day) AS n_delivered, (SELECT count(*) FROM samples WHERE went = day) AS n_done,
       (SELECT count(*) FROM samples WHERE came <= day AND (went IS NULL OR went > day)) AS n_waiting
FROM dates
