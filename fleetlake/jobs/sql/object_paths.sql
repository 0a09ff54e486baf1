-- Name, stem, trusted path and archive path of each object outside the archive.
WITH r AS (
  SELECT path, regexp_replace(path, '^raw/', '') AS rel, regexp_extract(path, '[^/]*$') AS name FROM snapshot_files
  WHERE NOT regexp_matches(path, '(^|/)processed/')
)
SELECT path, name, split_part(name, '.', 1) AS stem,
       'api/' || regexp_extract(rel, '(^|/)api/([^/]*)/', 2) || '/' || split_part(name, '.', 1) || '_p.parquet' AS trusted,
       regexp_extract(rel, '^(.*/)', 1) || 'processed/' || name AS archive
FROM r
