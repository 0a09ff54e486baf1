-- Top twenty 0.01-degree cells by distinct buses.
WITH o AS (
  SELECT cd_prefixo_veiculo, dt_delta, CAST(floor(latitude / 0.01) AS BIGINT) AS cell_y,
         CAST(floor(longitude / 0.01) AS BIGINT) AS cell_x FROM gold_positions
  WHERE cd_prefixo_veiculo IS NOT NULL AND dt_delta IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND NOT (latitude = 0 AND longitude = 0)
), c AS (
  SELECT cell_y, cell_x, count(DISTINCT cd_prefixo_veiculo) AS vehicles,
         count(DISTINCT (cd_prefixo_veiculo, dt_delta)) AS observations FROM o GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY vehicles DESC, observations DESC, cell_y, cell_x) AS INTEGER) AS rank,
       cell_y, cell_x, vehicles, observations FROM c ORDER BY rank LIMIT 20
