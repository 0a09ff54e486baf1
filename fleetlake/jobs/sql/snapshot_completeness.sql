-- Reported versus listed vehicles per file, line and direction.
SELECT id_arquivo, cl, sl, min(hr) AS hr, max(qv) AS reported, count(*) AS listed, count(DISTINCT p) AS distinct_vehicles,
       CAST(coalesce(greatest(max(qv) - count(*), 0), 0) AS BIGINT) AS missing
FROM bronze_positions GROUP BY id_arquivo, cl, sl
