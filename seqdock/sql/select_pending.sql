-- Stored pending rows whose name is a queued work key.
SELECT sample, runtype, genome_size, species, r1, r2, processed, extra FROM sample_registry
WHERE NOT processed AND sample IN (SELECT sample FROM work_keys)
