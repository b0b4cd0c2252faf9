-- The analysis command of each stored pending sample (outdir ./results).
SELECT sample, list_concat(list_concat(list_concat(list_concat(list_concat(list_concat(list_concat(['bactopia', 'run', '-profile', 'docker'],
    CASE WHEN r1 IS NOT NULL THEN ['--r1', CAST(r1 AS VARCHAR)] ELSE CAST([] AS VARCHAR[]) END),
    CASE WHEN r2 IS NOT NULL THEN ['--r2', CAST(r2 AS VARCHAR)] ELSE CAST([] AS VARCHAR[]) END),
    CASE WHEN sample IS NOT NULL THEN ['--sample', CAST(sample AS VARCHAR)] ELSE CAST([] AS VARCHAR[]) END),
    CASE WHEN species IS NOT NULL THEN ['--species', CAST(species AS VARCHAR)] ELSE CAST([] AS VARCHAR[]) END),
    CASE WHEN genome_size IS NOT NULL THEN ['--genome_size', CAST(genome_size AS VARCHAR)] ELSE CAST([] AS VARCHAR[]) END),
    CASE WHEN runtype IS NOT NULL THEN ['--runtype', CAST(runtype AS VARCHAR)] ELSE CAST([] AS VARCHAR[]) END),
    ['--outdir', './results']) AS argv
FROM sample_registry WHERE NOT processed
