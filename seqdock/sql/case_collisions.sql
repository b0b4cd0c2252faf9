-- Distinct names that fold (trim, lower-case) to the same value.
WITH names AS (
  SELECT sample, max(reg) AS reg FROM (
    SELECT sample, 1 AS reg FROM sample_registry
    UNION ALL SELECT sample, 0 FROM manifest_rows
  ) WHERE sample IS NOT NULL GROUP BY sample
)
SELECT lower(regexp_replace(sample, '^\s+|\s+$', '', 'g')) AS folded, list_sort(list(sample)) AS names,
       sum(reg) AS in_registry
FROM names GROUP BY 1 HAVING count(*) > 1
