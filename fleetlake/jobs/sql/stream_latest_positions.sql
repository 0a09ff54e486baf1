-- Each bus's latest row: greatest minute, then fix text, then lowest line and coordinates.
SELECT p, dt_delta, cl, sl, ta, py, px FROM (
  SELECT *, row_number() OVER (PARTITION BY p ORDER BY dt_delta DESC, ta DESC NULLS LAST, cl ASC NULLS LAST,
                               py ASC NULLS LAST, px ASC NULLS LAST) AS r
  FROM silver_positions WHERE p IS NOT NULL AND dt_delta IS NOT NULL
) WHERE r = 1
