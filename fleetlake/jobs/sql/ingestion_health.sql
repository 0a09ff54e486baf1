-- Runs, failures, empty runs and rows loaded per process and day.
SELECT nm_processo, dt_delta, count(*) AS runs,
       count(*) FILTER (WHERE ds_status = 0) AS failures,
       count(*) FILTER (WHERE ds_status = 1 AND qtde_registro = 0) AS nothing,
       CAST(coalesce(sum(qtde_registro) FILTER (WHERE ds_status = 1), 0) AS BIGINT) AS rows_loaded,
       max(dt_processamento) AS last_run
FROM process_log GROUP BY ALL
