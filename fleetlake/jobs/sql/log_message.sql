-- Trimmed, cut and classified process-log messages.
WITH t AS (SELECT *, regexp_replace(ds_log, '^\s+|\s+$', '', 'g') AS m FROM process_log)
SELECT nm_processo, dt_processamento,
       CASE WHEN ds_status = 0 THEN 'failed' WHEN ds_status = 1 AND qtde_registro > 0 THEN 'loaded'
            WHEN ds_status = 1 AND qtde_registro = 0 THEN 'nothing' END AS outcome,
       substr(m, 1, 1000) AS message, length(m) > 1000 AS truncated
FROM t
