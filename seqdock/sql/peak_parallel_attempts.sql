-- Per date, the attempts running at each start or midnight, and the greatest number of them.
WITH ran AS (SELECT DISTINCT run_id, sample, success, exit_code, error, started_at AS s, finished_at AS e FROM outcomes WHERE finished_at > started_at),
dates AS (SELECT DISTINCT CAST(unnest(generate_series(date_trunc('day', s), e - INTERVAL 1 microsecond, INTERVAL 1 day)) AS TIMESTAMPTZ) AS day FROM ran),
parts AS (SELECT day, greatest(s, day) AS s, least(e, day + INTERVAL 1 day) AS e FROM ran JOIN dates ON s < day + INTERVAL 1 day AND e > day),
moments AS (SELECT DISTINCT day, s AS moment FROM parts),
counts AS (SELECT m.day, m.moment, count(*) AS n FROM moments m JOIN parts p ON p.day = m.day AND p.s <= m.moment AND p.e > m.moment GROUP BY ALL),
busy AS (SELECT day, sum(epoch_us(e) - epoch_us(s)) / 3.6e9 AS hours FROM parts GROUP BY day)
SELECT CAST(c.day AS DATE) AS day, max(n) AS peak, min(moment) FILTER (WHERE n = top) AS peak_at, any_value(b.hours) AS busy_hours
FROM (SELECT *, max(n) OVER (PARTITION BY day) AS top FROM counts) c JOIN busy b ON b.day = c.day GROUP BY c.day
