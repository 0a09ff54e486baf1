-- Each bus's daily track of fixes ordered by time.
WITH fx AS (
  SELECT p, dt_delta, ta, py, px FROM (
    SELECT *, row_number() OVER (PARTITION BY p, dt_delta ORDER BY ta DESC NULLS LAST, py ASC NULLS LAST, px ASC NULLS LAST) AS r
    FROM silver_positions
    WHERE p IS NOT NULL AND dt_delta IS NOT NULL AND py IS NOT NULL AND px IS NOT NULL AND NOT (py = 0 AND px = 0)
  ) WHERE r = 1
)
SELECT p, CAST(dt_delta AS DATE) AS day, CAST(count(*) AS INTEGER) AS n_points, min(dt_delta) AS first_t, max(dt_delta) AS last_t,
       list({'t': dt_delta, 'lat': py, 'lon': px} ORDER BY dt_delta) AS points
FROM fx GROUP BY p, CAST(dt_delta AS DATE)
