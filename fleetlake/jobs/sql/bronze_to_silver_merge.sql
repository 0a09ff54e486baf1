-- Typed bronze rows whose (vehicle, minute) silver lacks, one per key, stamped with the run time.
WITH n AS (
  SELECT *, CASE WHEN regexp_full_match(hr, '([01][0-9]|2[0-3]):[0-5][0-9]')
              THEN make_timestamp(year(dt_processamento), month(dt_processamento), day(dt_processamento),
                                  CAST(substr(hr, 1, 2) AS INTEGER), CAST(substr(hr, 4, 2) AS INTEGER), 0) END AS naive
  FROM bronze_positions
), t AS (
  SELECT hr, c, TRY_CAST(cl AS INTEGER) AS cl, TRY_CAST(sl AS INTEGER) AS sl, lt0, lt1, TRY_CAST(qv AS INTEGER) AS qv,
         TRY_CAST(p AS INTEGER) AS p, a, ta, py, px, sv, vs_is, dt_processamento AS loaded, id_arquivo,
         CASE WHEN naive > dt_processamento + INTERVAL 12 HOUR THEN naive - INTERVAL 1 DAY ELSE naive END AS dt_delta
  FROM n
), k AS (
  SELECT t.* FROM t WHERE NOT EXISTS (SELECT 1 FROM silver_positions s
                                      WHERE s.p IS NOT DISTINCT FROM t.p AND s.dt_delta IS NOT DISTINCT FROM t.dt_delta)
)
SELECT hr, c, cl, sl, lt0, lt1, qv, p, a, ta, py, px, sv, vs_is, dt_delta,
       TIMESTAMPTZ '2025-03-20 12:00:00+00' AS dt_processamento
FROM (
  SELECT *, row_number() OVER (PARTITION BY p, dt_delta ORDER BY ta DESC NULLS LAST, cl ASC NULLS LAST, py ASC NULLS LAST,
         px ASC NULLS LAST, hr ASC NULLS LAST, c ASC NULLS LAST, sl ASC NULLS LAST, lt0 ASC NULLS LAST, lt1 ASC NULLS LAST,
         qv ASC NULLS LAST, a ASC NULLS LAST, sv ASC NULLS LAST, vs_is ASC NULLS LAST, loaded ASC NULLS LAST,
         id_arquivo ASC NULLS LAST) AS r
  FROM k
) WHERE r = 1
