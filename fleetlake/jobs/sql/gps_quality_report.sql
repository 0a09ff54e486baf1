-- Daily quality counts of bronze positions.
SELECT CAST(dt_processamento AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE py IS NULL OR px IS NULL) AS null_coord,
       count(*) FILTER (WHERE py = 0 AND px = 0) AS zero_coord,
       count(*) FILTER (WHERE py IS NOT NULL AND px IS NOT NULL AND NOT (py = 0 AND px = 0)
                        AND NOT (py BETWEEN -24.1 AND -23.2 AND px BETWEEN -47.2 AND -46.1)) AS out_of_area,
       count(*) FILTER (WHERE ta IS NULL OR NOT regexp_full_match(ta, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}(:?[0-9]{2})?)')
                        OR try_strptime(substr(ta, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NULL) AS bad_ta,
       count(*) FILTER (WHERE p IS NULL OR p NOT BETWEEN -2147483648 AND 2147483647) AS bad_p,
       count(*) - count(DISTINCT (hr, c, cl, sl, lt0, lt1, qv, p, a, ta, py, px, sv, vs_is, dt_processamento, id_arquivo)) AS repeated
FROM bronze_positions GROUP BY 1
