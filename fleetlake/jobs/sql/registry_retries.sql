-- Files registered more than once and how many of their attempts bronze holds.
WITH ids AS (SELECT DISTINCT id_arquivo FROM bronze_positions)
SELECT nm_arquivo, count(*) AS attempts, min(id) AS first_id, max(id) AS last_id, min(dt_processamento) AS first_at,
       max(dt_processamento) AS last_at, count(ids.id_arquivo) AS loaded_ids, count(ids.id_arquivo) > 1 AS duplicated
FROM file_registry LEFT JOIN ids ON ids.id_arquivo = file_registry.id
GROUP BY nm_arquivo HAVING count(*) >= 2
