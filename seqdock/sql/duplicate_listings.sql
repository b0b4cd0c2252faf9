-- Observations delivered two or more times with identical values.
SELECT path, length, modification_time, count(*) AS n_copies
FROM read_files GROUP BY path, length, modification_time HAVING count(*) > 1
