-- Full snapshot time from load time and HH:mm hour, moved back a day past midnight.
WITH n AS (
  SELECT hr, dt_processamento, id_arquivo, p,
         CASE WHEN regexp_full_match(hr, '([01][0-9]|2[0-3]):[0-5][0-9]')
              THEN make_timestamp(year(dt_processamento), month(dt_processamento), day(dt_processamento),
                                  CAST(substr(hr, 1, 2) AS INTEGER), CAST(substr(hr, 4, 2) AS INTEGER), 0) END AS naive
  FROM bronze_positions
)
SELECT hr, dt_processamento, id_arquivo, p,
       CASE WHEN naive > dt_processamento + INTERVAL 12 HOUR THEN naive - INTERVAL 1 DAY ELSE naive END AS dt_delta,
       coalesce(naive > dt_processamento + INTERVAL 12 HOUR, false) AS rolled
FROM n
