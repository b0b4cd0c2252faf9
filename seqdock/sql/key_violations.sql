-- NULL and repeated names among the new sheet lines.
SELECT sample, count(*) AS n_rows FROM manifest_rows m
WHERE NOT EXISTS (SELECT 1 FROM sample_registry r WHERE r.sample = m.sample)
GROUP BY sample HAVING sample IS NULL OR count(*) > 1
