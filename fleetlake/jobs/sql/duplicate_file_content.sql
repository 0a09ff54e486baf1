-- Groups of non-empty files with byte-identical bodies.
SELECT min(path) AS first_path, count(*) AS copies, any_value(length) AS length, list(path ORDER BY path) AS paths
FROM snapshot_files WHERE length > 0 GROUP BY content HAVING count(*) >= 2
