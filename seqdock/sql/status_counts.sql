-- Stored flags counted as two labelled rows.
SELECT 'Processed' AS status, count(*) FILTER (WHERE processed) AS n_samples FROM sample_registry
UNION ALL
SELECT 'Unprocessed', count(*) FILTER (WHERE NOT processed) FROM sample_registry
