-- Gold rebuilt from all of bronze: the last load of each file, dated by its day folder, one row per (vehicle, minute).
WITH names AS (SELECT id, min(nm_arquivo) AS name FROM file_registry GROUP BY id),
held AS (
  SELECT id, name, CAST(regexp_extract(name, '(^|/)api/([^/]*)/', 2) AS VARCHAR) AS folder
  FROM names WHERE id IN (SELECT id_arquivo FROM bronze_positions)
), loads AS (
  SELECT id, TRY_CAST(folder AS DATE) AS day, id = max(id) OVER (PARTITION BY name) AS current
  FROM held WHERE regexp_full_match(folder, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(folder AS DATE) IS NOT NULL
), n AS (
  SELECT b.*, day, coalesce(CAST(day AS TIMESTAMP), date_trunc('day', dt_processamento)) AS base,
         CASE WHEN regexp_full_match(hr, '([01][0-9]|2[0-3]):[0-5][0-9]')
              THEN to_minutes(CAST(substr(hr, 1, 2) AS INTEGER) * 60 + CAST(substr(hr, 4, 2) AS INTEGER)) END AS clock
  FROM bronze_positions b LEFT JOIN loads ON id_arquivo = id WHERE coalesce(current, true)
), t AS (
  SELECT hr, c, TRY_CAST(cl AS INTEGER) AS cl, TRY_CAST(sl AS INTEGER) AS sl, lt0, lt1, TRY_CAST(qv AS INTEGER) AS qv,
         TRY_CAST(p AS INTEGER) AS p, a, ta, py, px, sv, vs_is,
         CASE WHEN day IS NULL AND base + clock > dt_processamento + INTERVAL 12 HOUR THEN base + clock - INTERVAL 1 DAY
              ELSE base + clock END AS dt_delta
  FROM n
)
SELECT hr AS hr_referencia, c AS cd_letreiro, cl AS cd_linha, sl AS nu_sentido, lt1 AS ds_destino, lt0 AS ds_origem,
       qv AS qtde_veiculos_localizados, p AS cd_prefixo_veiculo, a AS flg_acessibilidade, ta AS hr_localizacao,
       py AS latitude, px AS longitude, sv, vs_is, dt_delta, TIMESTAMPTZ '2025-03-20 12:00:00+00' AS dt_processamento
FROM (
  SELECT *, row_number() OVER (PARTITION BY p, dt_delta ORDER BY ta DESC NULLS LAST, cl ASC NULLS LAST, py ASC NULLS LAST,
         px ASC NULLS LAST, hr ASC NULLS LAST, c ASC NULLS LAST, sl ASC NULLS LAST, lt0 ASC NULLS LAST, lt1 ASC NULLS LAST,
         qv ASC NULLS LAST, a ASC NULLS LAST, sv ASC NULLS LAST, vs_is ASC NULLS LAST) AS r
  FROM t
) WHERE r = 1
