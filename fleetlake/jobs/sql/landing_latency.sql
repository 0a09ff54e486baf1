-- Landing delay after the poll minute, per poll day.
WITH s AS (
  SELECT regexp_extract(regexp_extract(path, '[^/]*$'), '([0-9]{8}_[0-9]{4})', 1) AS stamp, modificationTime FROM snapshot_files
), t AS (
  SELECT try_strptime(stamp, '%Y%m%d_%H%M') AS poll_local, modificationTime FROM s WHERE stamp <> ''
)
SELECT CAST(poll_local AS DATE) AS day, count(*) AS files,
       avg(epoch(modificationTime) - epoch(timezone('America/Sao_Paulo', poll_local))) AS mean_latency_s,
       CAST(floor(max(epoch(modificationTime) - epoch(timezone('America/Sao_Paulo', poll_local)))) AS BIGINT) AS max_latency_s,
       count(*) FILTER (WHERE epoch(modificationTime) - epoch(timezone('America/Sao_Paulo', poll_local)) > 600) AS late
FROM t WHERE poll_local IS NOT NULL GROUP BY ALL
