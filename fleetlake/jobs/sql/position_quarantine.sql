-- Every bronze row with the first reason it must not reach silver.
SELECT id_arquivo, p, hr,
       CASE WHEN p IS NULL OR p NOT BETWEEN -2147483648 AND 2147483647 THEN 'bad_vehicle'
            WHEN hr IS NULL OR NOT regexp_full_match(hr, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN 'bad_hour'
            WHEN py IS NULL OR px IS NULL OR (py = 0 AND px = 0) THEN 'no_position'
            WHEN NOT (py BETWEEN -24.1 AND -23.2 AND px BETWEEN -47.2 AND -46.1) THEN 'out_of_area' END AS reason
FROM bronze_positions
