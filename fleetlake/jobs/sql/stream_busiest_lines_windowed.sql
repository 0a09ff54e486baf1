-- Distinct buses and (bus, minute) observations per line in 10-minute windows (one micro-batch: nothing late).
SELECT time_bucket(INTERVAL 10 MINUTE, dt_delta) AS window_start, cl, count(DISTINCT p) AS vehicles,
       count(DISTINCT (p, dt_delta)) AS observations
FROM silver_positions WHERE p IS NOT NULL AND cl IS NOT NULL AND dt_delta IS NOT NULL GROUP BY ALL
