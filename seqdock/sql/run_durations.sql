-- Per run: span, attempts, summed and longest attempt seconds, timeouts.
WITH attempts AS (SELECT DISTINCT run_id, sample, success, exit_code, error, started_at, finished_at FROM outcomes)
SELECT run_id, min(started_at) AS started, max(finished_at) AS finished, count(*) AS n_attempts,
       sum((epoch_us(finished_at) - epoch_us(started_at)) / 1e6) AS total_seconds,
       max((epoch_us(finished_at) - epoch_us(started_at)) / 1e6) AS max_seconds,
       count(*) FILTER (WHERE NOT success AND exit_code IS NULL) AS n_timeouts
FROM attempts GROUP BY run_id
