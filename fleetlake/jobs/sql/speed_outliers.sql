-- Segments faster than 120 km/h with the later fix's smallest line.
WITH fx AS (
  SELECT p, dt_delta, ta, py, px FROM (
    SELECT *, row_number() OVER (PARTITION BY p, dt_delta ORDER BY ta DESC NULLS LAST, py ASC NULLS LAST, px ASC NULLS LAST) AS r
    FROM silver_positions
    WHERE p IS NOT NULL AND dt_delta IS NOT NULL AND py IS NOT NULL AND px IS NOT NULL AND NOT (py = 0 AND px = 0)
  ) WHERE r = 1
), s AS (
  SELECT p, lag(dt_delta) OVER w AS t0, lag(py) OVER w AS py0, lag(px) OVER w AS px0, dt_delta, py, px
  FROM fx WINDOW w AS (PARTITION BY p ORDER BY dt_delta)
), g AS (
  SELECT p, dt_delta AS t_to, 2 * 6371000 * asin(least(1, sqrt(pow(sin(radians(py - py0) / 2), 2) + cos(radians(py0)) * cos(radians(py)) * pow(sin(radians(px - px0) / 2), 2)))) AS dist_m,
         epoch(dt_delta - t0) AS secs
  FROM s WHERE t0 IS NOT NULL AND epoch(dt_delta - t0) <= 1800
), l AS (SELECT p, dt_delta AS t_to, min(cl) AS cl FROM silver_positions WHERE p IS NOT NULL AND dt_delta IS NOT NULL GROUP BY ALL)
SELECT g.p, g.t_to, l.cl, g.dist_m, g.dist_m / g.secs * 3.6 AS speed_kmh
FROM g LEFT JOIN l USING (p, t_to) WHERE g.dist_m / g.secs * 3.6 > 120
