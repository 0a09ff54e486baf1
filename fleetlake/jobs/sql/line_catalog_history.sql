-- Versions of each line code's normalised sign, origin and destination over snapshots.
WITH n AS (
  SELECT cl, dt_delta,
         upper(nfc_normalize(regexp_replace(regexp_replace(c, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) AS c,
         upper(nfc_normalize(regexp_replace(regexp_replace(lt0, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) AS lt0,
         upper(nfc_normalize(regexp_replace(regexp_replace(lt1, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) AS lt1
  FROM silver_positions WHERE cl IS NOT NULL AND dt_delta IS NOT NULL
), cnt AS (SELECT cl, dt_delta, c, lt0, lt1, count(*) AS k FROM n GROUP BY ALL),
top AS (
  SELECT cl, dt_delta, c, lt0, lt1 FROM (
    SELECT *, row_number() OVER (PARTITION BY cl, dt_delta ORDER BY k DESC, c ASC NULLS LAST, lt0 ASC NULLS LAST, lt1 ASC NULLS LAST) AS r
    FROM cnt
  ) WHERE r = 1
), v AS (
  SELECT *, lag(c) OVER w AS pc, lag(lt0) OVER w AS p0, lag(lt1) OVER w AS p1, lag(dt_delta) OVER w AS pt
  FROM top WINDOW w AS (PARTITION BY cl ORDER BY dt_delta)
), starts AS (
  SELECT cl, dt_delta AS valid_from, c, lt0, lt1 FROM v
  WHERE pt IS NULL OR pc IS DISTINCT FROM c OR p0 IS DISTINCT FROM lt0 OR p1 IS DISTINCT FROM lt1
)
SELECT cl, valid_from, lead(valid_from) OVER (PARTITION BY cl ORDER BY valid_from) AS valid_to, c, lt0, lt1,
       lead(valid_from) OVER (PARTITION BY cl ORDER BY valid_from) IS NULL AS current
FROM starts
