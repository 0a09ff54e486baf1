-- Maximal runs of a bus's snapshots on one line and direction with gaps of at most 30 minutes.
WITH s AS (
  SELECT p, dt_delta, cl, sl FROM (
    SELECT p, dt_delta, cl, sl, row_number() OVER (PARTITION BY p, dt_delta ORDER BY cl, sl ASC NULLS LAST) AS r
    FROM silver_positions WHERE p IS NOT NULL AND dt_delta IS NOT NULL AND cl IS NOT NULL
  ) WHERE r = 1
), m AS (
  SELECT *, CASE WHEN lag(dt_delta) OVER w IS NULL OR epoch(dt_delta - lag(dt_delta) OVER w) > 1800
                   OR lag(cl) OVER w IS DISTINCT FROM cl OR lag(sl) OVER w IS DISTINCT FROM sl THEN 1 ELSE 0 END AS new
  FROM s WINDOW w AS (PARTITION BY p ORDER BY dt_delta)
), g AS (SELECT *, sum(new) OVER (PARTITION BY p ORDER BY dt_delta) AS trip FROM m)
SELECT p, min(dt_delta) AS start, max(dt_delta) AS "end", any_value(cl) AS cl, any_value(sl) AS sl, count(*) AS snapshots
FROM g GROUP BY p, trip
