-- Coordinate extremes and mean position per line and direction.
SELECT cl, sl, count(*) AS n, min(py) AS min_lat, max(py) AS max_lat, min(px) AS min_lon, max(px) AS max_lon,
       avg(py) AS mean_lat, avg(px) AS mean_lon
FROM silver_positions WHERE cl IS NOT NULL AND py IS NOT NULL AND px IS NOT NULL AND NOT (py = 0 AND px = 0)
GROUP BY ALL
