-- Registry rows for eligible landed files, with the MD5-derived id and the Sao Paulo run time.
WITH f AS (
  SELECT path, length, regexp_replace(path, '^raw/', '') AS rel, regexp_extract(path, '[^/]*$') AS name,
         TRY_CAST(regexp_extract(path, '(^|/)api/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 2) AS DATE) AS day
  FROM snapshot_files
)
SELECT CAST(('0x' || substr(md5(rel), 1, 15))::UBIGINT AS BIGINT) AS id, rel AS nm_arquivo,
       TIMESTAMP '2025-03-20 09:00:00' AS dt_processamento, length AS nr_tamanho_byte
FROM f
WHERE length > 0 AND NOT regexp_matches(path, '(^|/)processed/') AND regexp_matches(name, '^[A-Za-z0-9]')
  AND day IS NOT NULL AND contains(name, strftime(day, '%Y%m%d'))
  AND CAST(('0x' || substr(md5(rel), 1, 15))::UBIGINT AS BIGINT) NOT IN (SELECT id FROM file_registry)
