-- Bronze rows whose snapshot time is after 2025-03-10 11:59.
WITH n AS (
  SELECT p, hr, dt_processamento, id_arquivo,
         CASE WHEN regexp_full_match(hr, '([01][0-9]|2[0-3]):[0-5][0-9]')
              THEN make_timestamp(year(dt_processamento), month(dt_processamento), day(dt_processamento),
                                  CAST(substr(hr, 1, 2) AS INTEGER), CAST(substr(hr, 4, 2) AS INTEGER), 0) END AS naive
  FROM bronze_positions
), d AS (
  SELECT p, hr, dt_processamento, id_arquivo,
         CASE WHEN naive > dt_processamento + INTERVAL 12 HOUR THEN naive - INTERVAL 1 DAY ELSE naive END AS dt_delta
  FROM n
)
SELECT p, hr, dt_processamento, dt_delta, id_arquivo FROM d WHERE dt_delta > TIMESTAMP '2025-03-10 11:59:00'
