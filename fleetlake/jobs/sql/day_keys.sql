-- Run day and its text forms per distinct processing time.
SELECT DISTINCT dt_processamento, CAST(dt_processamento AS DATE) AS day, strftime(dt_processamento, '%Y-%m-%d') AS day_dash,
       strftime(dt_processamento, '%Y%m%d') AS day_compact
FROM process_log
