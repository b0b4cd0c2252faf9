-- Names delivered with two or more distinct value tuples.
SELECT sample, count(*) AS n_lines,
       count(DISTINCT struct_pack(runtype := runtype, genome_size := genome_size, species := species,
                                  r1 := r1, r2 := r2, extra := extra)) AS n_variants,
       list_sort(list(DISTINCT sheet)) AS sheets
FROM manifest_rows WHERE sample IS NOT NULL
GROUP BY sample HAVING n_variants > 1
