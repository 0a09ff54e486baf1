-- One row per vehicle element of each line of each payload that parses as a document.
WITH d AS (
  SELECT fetch_id, TRY_CAST(body AS JSON) AS j FROM feed_payloads
), l AS (
  SELECT fetch_id, j ->> '$.hr' AS hr, unnest(CAST(j -> '$.l' AS JSON[])) AS line
  FROM d WHERE json_type(j) = 'OBJECT' AND json_type(j -> '$.l') = 'ARRAY'
), v AS (
  SELECT fetch_id, hr, line, unnest(CAST(line -> '$.vs' AS JSON[])) AS veh
  FROM l WHERE json_type(line) = 'OBJECT' AND json_type(line -> '$.vs') = 'ARRAY'
)
SELECT fetch_id, hr, line ->> '$.c' AS c, CAST(line ->> '$.cl' AS BIGINT) AS cl, CAST(line ->> '$.sl' AS BIGINT) AS sl,
       line ->> '$.lt0' AS lt0, line ->> '$.lt1' AS lt1, CAST(line ->> '$.qv' AS BIGINT) AS qv,
       CAST(veh ->> '$.p' AS BIGINT) AS p, CAST(veh ->> '$.a' AS BOOLEAN) AS a, veh ->> '$.ta' AS ta,
       CAST(veh ->> '$.py' AS DOUBLE) AS py, CAST(veh ->> '$.px' AS DOUBLE) AS px, veh ->> '$.sv' AS sv,
       veh ->> '$.is' AS vs_is
FROM v
