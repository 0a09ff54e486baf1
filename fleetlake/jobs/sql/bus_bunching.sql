-- Pairs of buses on the same line code within 200 m in the same snapshot.
WITH f AS (
  SELECT p, cl, dt_delta, py, px FROM (
    SELECT *, row_number() OVER (PARTITION BY p, cl, dt_delta ORDER BY ta DESC NULLS LAST, py ASC NULLS LAST, px ASC NULLS LAST) AS r
    FROM silver_positions WHERE p IS NOT NULL AND cl IS NOT NULL AND dt_delta IS NOT NULL
      AND py IS NOT NULL AND px IS NOT NULL AND NOT (py = 0 AND px = 0)
  ) WHERE r = 1
), pairs AS (
  SELECT a.cl, a.dt_delta, a.p AS p1, b.p AS p2, 2 * 6371000 * asin(least(1, sqrt(pow(sin(radians(b.py - a.py) / 2), 2) + cos(radians(a.py)) * cos(radians(b.py)) * pow(sin(radians(b.px - a.px) / 2), 2)))) AS dist_m
  FROM f a JOIN f b ON a.cl = b.cl AND a.dt_delta = b.dt_delta AND a.p < b.p
)
SELECT * FROM pairs WHERE dist_m <= 200
