-- Rows, latest snapshot and latest Sao Paulo load time per layer.
WITH b AS (
  SELECT dt_processamento,
         CASE WHEN regexp_full_match(hr, '([01][0-9]|2[0-3]):[0-5][0-9]')
              THEN make_timestamp(year(dt_processamento), month(dt_processamento), day(dt_processamento),
                                  CAST(substr(hr, 1, 2) AS INTEGER), CAST(substr(hr, 4, 2) AS INTEGER), 0) END AS naive
  FROM bronze_positions
)
SELECT 'bronze' AS layer, count(*) AS rows,
       max(CASE WHEN naive > dt_processamento + INTERVAL 12 HOUR THEN naive - INTERVAL 1 DAY ELSE naive END) AS latest_snapshot,
       max(dt_processamento) AS latest_load FROM b
UNION ALL
SELECT 'silver', count(*), max(dt_delta), max(timezone('America/Sao_Paulo', dt_processamento)) FROM silver_positions
UNION ALL
SELECT 'gold', count(*), max(dt_delta), max(timezone('America/Sao_Paulo', dt_processamento)) FROM gold_positions
