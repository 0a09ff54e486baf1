-- Buses silent for over 30 minutes, or with 3+ fixes in their last hour all within 50 m of the last one.
WITH latest_seen AS (SELECT max(dt_delta) AS t FROM silver_positions),
last AS (SELECT p, max(dt_delta) AS last_seen FROM silver_positions WHERE p IS NOT NULL AND dt_delta IS NOT NULL GROUP BY p),
fx AS (
  SELECT p, dt_delta, py, px FROM (
    SELECT *, row_number() OVER (PARTITION BY p, dt_delta ORDER BY ta DESC NULLS LAST, py ASC NULLS LAST, px ASC NULLS LAST) AS r
    FROM silver_positions
    WHERE p IS NOT NULL AND dt_delta IS NOT NULL AND py IS NOT NULL AND px IS NOT NULL AND NOT (py = 0 AND px = 0)
  ) WHERE r = 1
), win AS (
  SELECT fx.* FROM fx JOIN last USING (p) WHERE fx.dt_delta >= last.last_seen - INTERVAL 60 MINUTE
), endfix AS (SELECT p, arg_max(py, dt_delta) AS ey, arg_max(px, dt_delta) AS ex FROM win GROUP BY p),
moved AS (
  SELECT win.p, count(*) AS fixes,
         max(2 * 6371000 * asin(least(1, sqrt(pow(sin(radians(ey - py) / 2), 2) + cos(radians(py)) * cos(radians(ey)) * pow(sin(radians(ex - px) / 2), 2))))) AS moved_m
  FROM win JOIN endfix USING (p) GROUP BY win.p
)
SELECT last.p, last.last_seen, CAST(datediff('minute', last.last_seen, latest_seen.t) AS BIGINT) AS silent_min,
       coalesce(moved.fixes, 0) AS fixes, moved.moved_m
FROM last CROSS JOIN latest_seen LEFT JOIN moved USING (p)
WHERE datediff('minute', last.last_seen, latest_seen.t) > 30 OR (coalesce(moved.fixes, 0) >= 3 AND moved.moved_m < 50)
