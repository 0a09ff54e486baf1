-- Rows and distinct (vehicle, minute) keys per snapshot day in each layer.
WITH n AS (
  SELECT p, dt_processamento,
         CASE WHEN regexp_full_match(hr, '([01][0-9]|2[0-3]):[0-5][0-9]')
              THEN make_timestamp(year(dt_processamento), month(dt_processamento), day(dt_processamento),
                                  CAST(substr(hr, 1, 2) AS INTEGER), CAST(substr(hr, 4, 2) AS INTEGER), 0) END AS naive
  FROM bronze_positions
), b AS (
  SELECT p, CASE WHEN naive > dt_processamento + INTERVAL 12 HOUR THEN naive - INTERVAL 1 DAY ELSE naive END AS dt_delta FROM n
), parts AS (
  SELECT CAST(dt_delta AS DATE) AS day, count(*) AS bronze_rows, count(DISTINCT CASE WHEN p IS NOT NULL THEN (p, dt_delta) END) AS bronze_keys,
         0 AS silver_rows, 0 AS silver_keys, 0 AS gold_rows, 0 AS gold_keys
  FROM b WHERE dt_delta IS NOT NULL GROUP BY 1
  UNION ALL
  SELECT CAST(dt_delta AS DATE), 0, 0, count(*), count(DISTINCT CASE WHEN p IS NOT NULL THEN (p, dt_delta) END), 0, 0
  FROM silver_positions WHERE dt_delta IS NOT NULL GROUP BY 1
  UNION ALL
  SELECT CAST(dt_delta AS DATE), 0, 0, 0, 0, count(*),
         count(DISTINCT CASE WHEN cd_prefixo_veiculo IS NOT NULL THEN (cd_prefixo_veiculo, dt_delta) END)
  FROM gold_positions WHERE dt_delta IS NOT NULL GROUP BY 1
)
SELECT day, CAST(sum(bronze_rows) AS BIGINT) AS bronze_rows, CAST(sum(bronze_keys) AS BIGINT) AS bronze_keys,
       CAST(sum(silver_rows) AS BIGINT) AS silver_rows, CAST(sum(silver_keys) AS BIGINT) AS silver_keys,
       CAST(sum(gold_rows) AS BIGINT) AS gold_rows, CAST(sum(gold_keys) AS BIGINT) AS gold_keys,
       CAST(sum(gold_rows) - sum(gold_keys) AS BIGINT) AS gold_copies
FROM parts GROUP BY day
