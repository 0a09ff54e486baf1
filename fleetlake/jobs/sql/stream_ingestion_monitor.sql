-- Hourly runs, failures and rows loaded per process, with the alert flag.
SELECT nm_processo, date_trunc('hour', dt_processamento) AS hour, count(*) AS runs,
       count(*) FILTER (WHERE ds_status = 0) AS failures,
       CAST(coalesce(sum(qtde_registro) FILTER (WHERE ds_status = 1), 0) AS BIGINT) AS rows_loaded,
       count(*) FILTER (WHERE ds_status = 0) * 2 >= count(*) AS alert
FROM process_log GROUP BY ALL
