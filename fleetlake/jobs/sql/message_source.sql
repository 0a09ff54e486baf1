-- Topic records with the key decoded and chunk headers as integers.
WITH h AS (
  SELECT "partition", "offset", CAST(key AS VARCHAR) AS k, key, value, "timestamp",
         list_filter(headers, lambda x: x.key = 'chunk-id')[1].value AS cid,
         list_filter(headers, lambda x: x.key = 'chunk-count')[1].value AS ccount
  FROM feed_chunks
)
SELECT "partition", "offset", CASE WHEN key IS NOT NULL THEN decode(key) END AS snapshot_key,
       CASE WHEN regexp_full_match(decode(cid), '[0-9]+') THEN TRY_CAST(decode(cid) AS INTEGER) END AS chunk_id,
       CASE WHEN regexp_full_match(decode(ccount), '[0-9]+') THEN TRY_CAST(decode(ccount) AS INTEGER) END AS chunk_count,
       value, "timestamp"
FROM h
