-- Top ten lines by distinct vehicles, then distinct (vehicle, minute) observations.
WITH g AS (
  SELECT cd_linha, cd_letreiro, nu_sentido,
         count(DISTINCT cd_prefixo_veiculo) AS vehicles,
         count(DISTINCT CASE WHEN cd_prefixo_veiculo IS NOT NULL AND dt_delta IS NOT NULL
                             THEN (cd_prefixo_veiculo, dt_delta) END) AS observations
  FROM gold_positions GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY vehicles DESC, observations DESC, cd_linha ASC NULLS LAST,
                                  cd_letreiro ASC NULLS LAST, nu_sentido ASC NULLS LAST) AS INTEGER) AS rank,
       cd_linha, cd_letreiro, nu_sentido, vehicles, observations
FROM g ORDER BY rank LIMIT 10
