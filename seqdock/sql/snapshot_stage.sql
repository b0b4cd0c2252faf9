-- The new lines of the latest delivered sheet, as read back from the stage table.
WITH latest AS (SELECT arg_max(sheet, row_id) AS sheet FROM manifest_rows)
SELECT m.* FROM manifest_rows m, latest
WHERE m.sheet = latest.sheet
  AND NOT EXISTS (SELECT 1 FROM sample_registry r WHERE r.sample = m.sample)
