-- Sheet lines whose sample equals no registered sample (NULL names are kept).
SELECT m.* FROM manifest_rows m
WHERE NOT EXISTS (SELECT 1 FROM sample_registry r WHERE r.sample = m.sample)
