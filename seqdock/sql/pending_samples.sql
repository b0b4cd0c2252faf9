-- Stored registry rows whose flag is false.
SELECT sample, runtype, genome_size, species, r1, r2, processed, extra FROM sample_registry WHERE NOT processed
