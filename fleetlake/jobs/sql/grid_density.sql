-- Observations and distinct buses per 0.01-degree cell and hour.
WITH o AS (
  SELECT DISTINCT cd_prefixo_veiculo, dt_delta, latitude, longitude FROM gold_positions
  WHERE cd_prefixo_veiculo IS NOT NULL AND dt_delta IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND NOT (latitude = 0 AND longitude = 0)
)
SELECT CAST(floor(latitude / 0.01) AS BIGINT) AS cell_y, CAST(floor(longitude / 0.01) AS BIGINT) AS cell_x,
       date_trunc('hour', dt_delta) AS hour, count(*) AS observations, count(DISTINCT cd_prefixo_veiculo) AS vehicles
FROM o GROUP BY ALL
