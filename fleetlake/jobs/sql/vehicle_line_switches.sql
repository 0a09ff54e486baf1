-- Snapshots where a bus appears on a different line than in its previous snapshot.
WITH s AS (
  SELECT p, dt_delta, min(cl) AS cl FROM silver_positions
  WHERE p IS NOT NULL AND cl IS NOT NULL AND dt_delta IS NOT NULL GROUP BY ALL
), q AS (
  SELECT p, dt_delta, lag(cl) OVER w AS from_cl, cl AS to_cl, lag(dt_delta) OVER w AS t0
  FROM s WINDOW w AS (PARTITION BY p ORDER BY dt_delta)
)
SELECT p, dt_delta, from_cl, to_cl, CAST(epoch(dt_delta - t0) AS BIGINT) AS gap_s FROM q
WHERE from_cl IS NOT NULL AND from_cl <> to_cl
