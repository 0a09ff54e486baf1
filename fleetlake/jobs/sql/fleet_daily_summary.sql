-- Daily fleet headline from gold: buses, lines, snapshots, observations, accessible buses, mean lag.
WITH g AS (SELECT * FROM gold_positions WHERE dt_delta IS NOT NULL),
b AS (
  SELECT CAST(dt_delta AS DATE) AS day, cd_prefixo_veiculo, count(DISTINCT dt_delta) AS obs,
         max(CAST(flg_acessibilidade AS INTEGER)) AS acc
  FROM g WHERE cd_prefixo_veiculo IS NOT NULL GROUP BY ALL
), o AS (
  SELECT CAST(dt_delta AS DATE) AS day, count(DISTINCT cd_linha) AS lines, count(DISTINCT dt_delta) AS snapshots FROM g GROUP BY 1
), d AS (SELECT DISTINCT cd_prefixo_veiculo, dt_delta, cd_linha, hr_localizacao FROM g),
f AS (
  SELECT dt_delta,
         CASE WHEN regexp_full_match(hr_localizacao, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}(:?[0-9]{2})?)')
              THEN try_strptime(regexp_replace(regexp_replace(regexp_replace(hr_localizacao, 'Z$', '+00:00'),
                                 '([+-][0-9]{2})([0-9]{2})$', '\1:\2'), '([+-][0-9]{2})$', '\1:00'),
                                '%Y-%m-%dT%H:%M:%S%z') END AS fix
  FROM d
), l AS (
  SELECT CAST(dt_delta AS DATE) AS day,
         avg(greatest(CAST(epoch(timezone('America/Sao_Paulo', dt_delta)) - epoch(fix) AS BIGINT), 0)) AS mean_lag_s
  FROM f WHERE fix IS NOT NULL GROUP BY 1
)
SELECT o.day, CAST(coalesce(count(b.cd_prefixo_veiculo), 0) AS BIGINT) AS buses, o.lines, o.snapshots,
       CAST(coalesce(sum(b.obs), 0) AS BIGINT) AS observations,
       CAST(count(*) FILTER (WHERE b.acc = 1) AS BIGINT) AS accessible_buses, any_value(l.mean_lag_s) AS mean_lag_s
FROM o LEFT JOIN b USING (day) LEFT JOIN l USING (day)
GROUP BY o.day, o.lines, o.snapshots
