-- Top-level fields of landed documents that the snapshot schema does not know.
WITH j AS (
  SELECT path, json_keys(TRY_CAST(decode(content) AS JSON)) AS ks FROM snapshot_files
  WHERE length > 0 AND json_type(TRY_CAST(decode(content) AS JSON)) = 'OBJECT'
), f AS (SELECT DISTINCT path, unnest(ks) AS field FROM j)
SELECT field, count(DISTINCT path) AS files, min(path) AS first_path FROM f WHERE field NOT IN ('hr', 'l') GROUP BY field
