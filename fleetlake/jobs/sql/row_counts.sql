-- Rows and distinct vehicles per source file.
SELECT id_arquivo, count(*) AS rows, count(DISTINCT p) AS vehicles FROM bronze_positions GROUP BY id_arquivo
