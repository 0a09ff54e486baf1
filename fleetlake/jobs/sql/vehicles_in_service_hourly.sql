-- Distinct buses and snapshots per line and hour.
SELECT cd_linha, date_trunc('hour', dt_delta) AS hour, count(DISTINCT cd_prefixo_veiculo) AS vehicles,
       count(DISTINCT dt_delta) AS snapshots
FROM gold_positions WHERE cd_prefixo_veiculo IS NOT NULL AND dt_delta IS NOT NULL GROUP BY ALL
