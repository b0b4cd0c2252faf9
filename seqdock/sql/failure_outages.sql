-- Failed start moments between two good ones, where at least five samples were tried.
WITH attempts AS (SELECT DISTINCT * FROM outcomes),
good AS (SELECT DISTINCT started_at FROM attempts WHERE success),
failed AS (
  SELECT a.started_at, a.sample, (SELECT min(g.started_at) FROM good g WHERE g.started_at > a.started_at) AS resumed_at
  FROM attempts a WHERE a.started_at NOT IN (SELECT started_at FROM good)
)
SELECT min(started_at) AS started_at, max(started_at) AS last_started_at, resumed_at, count(*) AS n_attempts, count(DISTINCT sample) AS n_samples
FROM failed GROUP BY resumed_at HAVING count(DISTINCT sample) >= 5
