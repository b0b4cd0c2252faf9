-- Registry rows not flagged processed that have a recorded success.
WITH firsts AS (
  SELECT sample, finished_at, run_id, row_number() OVER (PARTITION BY sample ORDER BY finished_at, run_id) AS rn
  FROM outcomes WHERE success
)
SELECT r.sample, r.processed AS stored_flag, f.finished_at AS first_success, f.run_id
FROM sample_registry r JOIN firsts f ON f.sample = r.sample AND f.rn = 1
WHERE r.processed IS NULL OR NOT r.processed
