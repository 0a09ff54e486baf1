-- One bronze row per vehicle and snapshot minute: latest fix text, then lowest line and coordinates.
WITH n AS (
  SELECT *, CASE WHEN regexp_full_match(hr, '([01][0-9]|2[0-3]):[0-5][0-9]')
              THEN make_timestamp(year(dt_processamento), month(dt_processamento), day(dt_processamento),
                                  CAST(substr(hr, 1, 2) AS INTEGER), CAST(substr(hr, 4, 2) AS INTEGER), 0) END AS naive
  FROM bronze_positions
), d AS (
  SELECT * EXCLUDE (naive),
         CASE WHEN naive > dt_processamento + INTERVAL 12 HOUR THEN naive - INTERVAL 1 DAY ELSE naive END AS dt_delta
  FROM n
)
SELECT p, dt_delta, hr, c, cl, sl, lt0, lt1, qv, a, ta, py, px, sv, vs_is, dt_processamento, id_arquivo FROM (
  SELECT *, row_number() OVER (PARTITION BY p, dt_delta ORDER BY ta DESC NULLS LAST, cl ASC NULLS LAST,
         py ASC NULLS LAST, px ASC NULLS LAST, hr ASC NULLS LAST, c ASC NULLS LAST, sl ASC NULLS LAST,
         lt0 ASC NULLS LAST, lt1 ASC NULLS LAST, qv ASC NULLS LAST, a ASC NULLS LAST, sv ASC NULLS LAST,
         vs_is ASC NULLS LAST, dt_processamento ASC NULLS LAST, id_arquivo ASC NULLS LAST) AS r FROM d
) WHERE r = 1
