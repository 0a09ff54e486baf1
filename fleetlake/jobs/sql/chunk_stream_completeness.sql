-- Per snapshot key: chunk set completeness; plus one row counting keyless records.
WITH h AS (
  SELECT decode(key) AS snapshot_key,
         CASE WHEN regexp_full_match(decode(list_filter(headers, lambda x: x.key = 'chunk-id')[1].value), '[0-9]+')
              THEN TRY_CAST(decode(list_filter(headers, lambda x: x.key = 'chunk-id')[1].value) AS INTEGER) END AS chunk_id,
         CASE WHEN regexp_full_match(decode(list_filter(headers, lambda x: x.key = 'chunk-count')[1].value), '[0-9]+')
              THEN TRY_CAST(decode(list_filter(headers, lambda x: x.key = 'chunk-count')[1].value) AS INTEGER) END AS chunk_count
  FROM feed_chunks WHERE key IS NOT NULL
), k AS (
  SELECT snapshot_key, max(chunk_count) AS expected, count(DISTINCT chunk_id) AS present, count(*) AS records,
         min(chunk_id) AS lo, max(chunk_id) AS hi
  FROM h WHERE chunk_id IS NOT NULL AND chunk_count IS NOT NULL GROUP BY 1
)
SELECT snapshot_key, CAST(expected AS INTEGER) AS expected, CAST(present AS INTEGER) AS present, records,
       records - present AS redelivered,
       CASE WHEN present = expected AND lo = 0 AND hi = expected - 1 THEN 'complete' ELSE 'incomplete' END AS status
FROM k
UNION ALL
SELECT NULL, NULL, NULL, count(*), NULL, 'legacy' FROM feed_chunks WHERE key IS NULL
