-- Files of the 2025-03-10 folder whose name carries 20250310.
SELECT path, regexp_extract(path, '[^/]*$') AS name, length FROM snapshot_files
WHERE regexp_extract(path, '(^|/)api/([^/]*)/', 2) = '2025-03-10' AND NOT regexp_matches(path, '(^|/)processed/')
  AND contains(regexp_extract(path, '[^/]*$'), '20250310')
