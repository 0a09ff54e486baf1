-- One row per non-null line element of each payload that parses as a document with lines.
WITH d AS (
  SELECT fetch_id, TRY_CAST(body AS JSON) AS j FROM feed_payloads
), l AS (
  SELECT fetch_id, j ->> '$.hr' AS hr, unnest(CAST(j -> '$.l' AS JSON[])) AS line
  FROM d WHERE json_type(j) = 'OBJECT' AND json_type(j -> '$.l') = 'ARRAY'
)
SELECT fetch_id, hr, line ->> '$.c' AS c, CAST(line ->> '$.cl' AS BIGINT) AS cl, CAST(line ->> '$.sl' AS BIGINT) AS sl,
       line ->> '$.lt0' AS lt0, line ->> '$.lt1' AS lt1, CAST(line ->> '$.qv' AS BIGINT) AS qv,
       CAST(coalesce(json_array_length(line -> '$.vs'), 0) AS INTEGER) AS n_vs
FROM l WHERE json_type(line) = 'OBJECT'
