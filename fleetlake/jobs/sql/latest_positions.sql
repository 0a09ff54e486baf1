-- Each bus's row with the greatest snapshot time.
SELECT cd_prefixo_veiculo, dt_delta, cd_linha, nu_sentido, hr_localizacao, latitude, longitude, flg_acessibilidade
FROM (
  SELECT *, row_number() OVER (PARTITION BY cd_prefixo_veiculo ORDER BY dt_delta DESC, hr_localizacao DESC NULLS LAST,
         dt_processamento DESC, cd_linha ASC NULLS LAST, latitude ASC NULLS LAST, longitude ASC NULLS LAST) AS r
  FROM gold_positions WHERE cd_prefixo_veiculo IS NOT NULL AND dt_delta IS NOT NULL
) WHERE r = 1
