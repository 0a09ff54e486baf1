-- Landed objects outside the archive with size, day folder and landing time.
SELECT path AS file, regexp_extract(path, '[^/]*$') AS name,
       CASE WHEN regexp_full_match(regexp_extract(path, '(^|/)api/([^/]*)/', 2), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(regexp_extract(path, '(^|/)api/([^/]*)/', 2) AS DATE) END AS day,
       length AS size, modificationTime AS landed_at
FROM snapshot_files WHERE NOT regexp_matches(path, '(^|/)processed/')
