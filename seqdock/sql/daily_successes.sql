-- Per UTC start date: attempts, failures and samples whose first success started then.
WITH attempts AS (SELECT DISTINCT run_id, sample, success, exit_code, error, started_at, finished_at FROM outcomes),
per_day AS (
  SELECT CAST(timezone('UTC', started_at) AS DATE) AS day, count(*) AS n_attempts, count(*) FILTER (WHERE NOT success) AS n_failed
  FROM attempts GROUP BY 1
),
firsts AS (
  SELECT sample, started_at, row_number() OVER (PARTITION BY sample ORDER BY finished_at, started_at) AS rn
  FROM attempts WHERE success
),
first_days AS (SELECT CAST(timezone('UTC', started_at) AS DATE) AS day, count(*) AS n FROM firsts WHERE rn = 1 GROUP BY 1)
SELECT p.day, p.n_attempts, p.n_failed, coalesce(f.n, 0) AS n_first_successes
FROM per_day p LEFT JOIN first_days f ON f.day = p.day
