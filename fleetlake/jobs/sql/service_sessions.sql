-- Service sessions split at gaps longer than 30 minutes, with the lines served.
WITH t AS (SELECT DISTINCT p, dt_delta FROM silver_positions WHERE p IS NOT NULL AND dt_delta IS NOT NULL),
m AS (
  SELECT *, CASE WHEN lag(dt_delta) OVER w IS NULL OR epoch(dt_delta - lag(dt_delta) OVER w) > 1800 THEN 1 ELSE 0 END AS new
  FROM t WINDOW w AS (PARTITION BY p ORDER BY dt_delta)
), g AS (SELECT *, sum(new) OVER (PARTITION BY p ORDER BY dt_delta) AS sid FROM m),
s AS (SELECT p, sid, min(dt_delta) AS start, max(dt_delta) AS "end", count(*) AS n_snapshots FROM g GROUP BY p, sid)
SELECT s.p, s.start, s."end", s.n_snapshots,
       coalesce((SELECT list(DISTINCT x.cl ORDER BY x.cl) FROM silver_positions x
                 WHERE x.p = s.p AND x.dt_delta BETWEEN s.start AND s."end" AND x.cl IS NOT NULL), []) AS lines
FROM s
