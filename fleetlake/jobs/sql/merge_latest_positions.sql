-- Latest position per bus over gold and silver candidates; gold wins exact ties.
WITH c AS (
  SELECT cd_prefixo_veiculo AS p, dt_delta, cd_linha AS cl, hr_localizacao AS ta, latitude AS py, longitude AS px,
         dt_processamento, 'gold' AS source, 0 AS src FROM gold_positions
  WHERE cd_prefixo_veiculo IS NOT NULL AND dt_delta IS NOT NULL
  UNION ALL
  SELECT p, dt_delta, cl, ta, py, px, dt_processamento, 'silver', 1 FROM silver_positions
  WHERE p IS NOT NULL AND dt_delta IS NOT NULL
)
SELECT p, dt_delta, cl, ta, py, px, source FROM (
  SELECT *, row_number() OVER (PARTITION BY p ORDER BY dt_delta DESC, ta DESC NULLS LAST, dt_processamento DESC,
                               cl ASC NULLS LAST, py ASC NULLS LAST, px ASC NULLS LAST, src ASC) AS r FROM c
) WHERE r = 1
