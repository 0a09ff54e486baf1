-- Gaps of more than 20 minutes between an area's consecutive registered snapshots.
WITH s AS (
  SELECT DISTINCT try_strptime(regexp_extract(regexp_extract(nm_arquivo, '[^/]*$'), '([0-9]{8}_[0-9]{4})', 1), '%Y%m%d_%H%M') AS t,
         nullif(regexp_extract(regexp_extract(nm_arquivo, '[^/]*$'), '[0-9]{8}_[0-9]{4}_?(.*)\.json', 1), '') AS area
  FROM file_registry
), q AS (
  SELECT area, lag(t) OVER (PARTITION BY area ORDER BY t) AS gap_start, t AS gap_end FROM s WHERE t IS NOT NULL
)
SELECT area, gap_start, gap_end, CAST(floor(datediff('minute', gap_start, gap_end) / 10) - 1 AS BIGINT) AS missed
FROM q WHERE gap_start IS NOT NULL AND datediff('minute', gap_start, gap_end) > 20
