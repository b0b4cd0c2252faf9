-- Sheet lines with at least one problem and the sorted list of reasons.
WITH checked AS (
  SELECT row_id, sheet, line_no, sample, list_sort(list_filter([
      CASE WHEN sample IS NULL THEN 'null_sample' END,
      CASE WHEN regexp_matches(sample, '^\s|\s$') THEN 'blank_edges' END,
      CASE WHEN genome_size IS NOT NULL AND NOT coalesce((regexp_full_match(genome_size, '\s*[+-]?[0-9]+\s*') AND try_cast(trim(genome_size) AS BIGINT) BETWEEN -2147483648 AND 2147483647), FALSE) THEN 'bad_genome_size' END,
      CASE WHEN sample IS NOT NULL AND count(*) OVER (PARTITION BY sheet, sample) > 1 THEN 'repeated_in_sheet' END,
      CASE WHEN r1 IS NULL OR r2 IS NULL THEN 'missing_path' END], lambda x: x IS NOT NULL)) AS reasons
  FROM manifest_rows
)
SELECT * FROM checked WHERE len(reasons) > 0
