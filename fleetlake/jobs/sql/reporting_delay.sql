-- Per line: fix-to-snapshot lag (seconds, floored at 0), mean, maximum and stale count.
WITH d AS (
  SELECT DISTINCT cd_prefixo_veiculo, dt_delta, cd_linha, hr_localizacao FROM gold_positions
), f AS (
  SELECT cd_linha, dt_delta,
         CASE WHEN regexp_full_match(hr_localizacao, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}(:?[0-9]{2})?)')
              THEN try_strptime(regexp_replace(regexp_replace(regexp_replace(hr_localizacao, 'Z$', '+00:00'),
                                 '([+-][0-9]{2})([0-9]{2})$', '\1:\2'), '([+-][0-9]{2})$', '\1:00'),
                                '%Y-%m-%dT%H:%M:%S%z') END AS fix
  FROM d
), l AS (
  SELECT cd_linha, greatest(CAST(epoch(timezone('America/Sao_Paulo', dt_delta)) - epoch(fix) AS BIGINT), 0) AS lag_s
  FROM f WHERE fix IS NOT NULL AND dt_delta IS NOT NULL
)
SELECT cd_linha, count(*) AS n, avg(lag_s) AS mean_lag_s, max(lag_s) AS max_lag_s,
       count(*) FILTER (WHERE lag_s > 600) AS stale
FROM l GROUP BY ALL
