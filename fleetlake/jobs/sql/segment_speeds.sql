-- Distance and speed between consecutive fixes of a bus at most 30 minutes apart.
WITH fx AS (
  SELECT p, dt_delta, ta, py, px FROM (
    SELECT *, row_number() OVER (PARTITION BY p, dt_delta ORDER BY ta DESC NULLS LAST, py ASC NULLS LAST, px ASC NULLS LAST) AS r
    FROM silver_positions
    WHERE p IS NOT NULL AND dt_delta IS NOT NULL AND py IS NOT NULL AND px IS NOT NULL AND NOT (py = 0 AND px = 0)
  ) WHERE r = 1
), s AS (
  SELECT p, lag(dt_delta) OVER w AS t0, lag(py) OVER w AS py0, lag(px) OVER w AS px0, dt_delta, py, px
  FROM fx WINDOW w AS (PARTITION BY p ORDER BY dt_delta)
), a AS (SELECT p, t0, dt_delta, py0 AS py, px0 AS px FROM s), b AS (SELECT p, dt_delta, py, px FROM s)
SELECT s.p, s.t0 AS t_from, s.dt_delta AS t_to,
       2 * 6371000 * asin(least(1, sqrt(pow(sin(radians(s.py - s.py0) / 2), 2) + cos(radians(s.py0)) * cos(radians(s.py)) * pow(sin(radians(s.px - s.px0) / 2), 2)))) AS dist_m,
       2 * 6371000 * asin(least(1, sqrt(pow(sin(radians(s.py - s.py0) / 2), 2) + cos(radians(s.py0)) * cos(radians(s.py)) * pow(sin(radians(s.px - s.px0) / 2), 2))))
         / epoch(s.dt_delta - s.t0) * 3.6 AS speed_kmh
FROM s WHERE s.t0 IS NOT NULL AND epoch(s.dt_delta - s.t0) <= 1800
