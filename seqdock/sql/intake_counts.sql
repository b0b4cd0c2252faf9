-- What the sheet delivered last adds (its lines whose name is not registered) and how many
-- samples then wait; the query fails where registration would refuse the sheet.
WITH chosen AS (SELECT arg_max(sheet, row_id) AS sheet FROM manifest_rows),
new_lines AS (
  SELECT m.* FROM manifest_rows m JOIN chosen c ON m.sheet = c.sheet
  WHERE NOT EXISTS (SELECT 1 FROM sample_registry r WHERE r.sample = m.sample)
),
checked AS (
  SELECT CASE
    WHEN (SELECT count(*) FROM new_lines WHERE sample IS NULL) > 0
      THEN error('registration refused: NULL sample name')
    WHEN (SELECT count(*) - count(DISTINCT sample) FROM new_lines WHERE sample IS NOT NULL) > 0
      THEN error('registration refused: repeated sample names')
    WHEN (SELECT count(*) FROM new_lines
          WHERE genome_size IS NOT NULL
            AND NOT coalesce(regexp_full_match(genome_size, '\s*[+-]?[0-9]+\s*')
                 AND TRY_CAST(regexp_replace(genome_size, '\s', '', 'g') AS HUGEINT) BETWEEN -2147483648 AND 2147483647, false)) > 0
      THEN error('genome_size is not a 32-bit integer')
    ELSE 0 END AS ok
)
SELECT (SELECT count(*) FROM new_lines) + ok AS n_inserted,
       (SELECT count(*) FROM sample_registry WHERE processed = false) + (SELECT count(*) FROM new_lines) + ok AS n_pending
FROM checked
