-- Registry attempts per file against the outcomes the process log names for it.
WITH a AS (SELECT nm_arquivo, count(*) AS attempts, max(dt_processamento) AS last_attempt FROM file_registry GROUP BY 1),
n AS (
  SELECT regexp_extract(ds_log, '(api/[^ :]*?\.json)', 1) AS nm_arquivo, ds_status, qtde_registro, dt_processamento
  FROM process_log
), o AS (
  SELECT nm_arquivo, count(*) AS outcomes, count(*) FILTER (WHERE ds_status = 1) AS successes,
         CAST(coalesce(sum(qtde_registro) FILTER (WHERE ds_status = 1), 0) AS BIGINT) AS rows_logged,
         max(dt_processamento) AS last_outcome
  FROM n WHERE nm_arquivo <> '' GROUP BY 1
)
SELECT a.nm_arquivo, a.attempts, CAST(coalesce(o.outcomes, 0) AS BIGINT) AS outcomes,
       CAST(coalesce(o.successes, 0) AS BIGINT) AS successes, CAST(coalesce(o.rows_logged, 0) AS BIGINT) AS rows_logged,
       a.last_attempt, o.last_outcome,
       CASE WHEN o.successes > 0 THEN 'loaded' WHEN o.outcomes > 0 THEN 'failed' ELSE 'unlogged' END AS status
FROM a LEFT JOIN o USING (nm_arquivo)
