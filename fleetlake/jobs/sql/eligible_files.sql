-- Non-empty files outside the archive whose name starts with an ASCII letter or digit.
SELECT path, regexp_extract(path, '[^/]*$') AS name, length FROM snapshot_files
WHERE length > 0 AND NOT regexp_matches(path, '(^|/)processed/') AND regexp_matches(regexp_extract(path, '[^/]*$'), '^[A-Za-z0-9]')
