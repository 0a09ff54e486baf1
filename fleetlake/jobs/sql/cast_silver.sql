-- Bronze columns cast to silver types; out-of-range integers become null.
SELECT hr, c, TRY_CAST(cl AS INTEGER) AS cl, TRY_CAST(sl AS INTEGER) AS sl, lt0, lt1, TRY_CAST(qv AS INTEGER) AS qv,
       TRY_CAST(p AS INTEGER) AS p, a, ta, py, px, sv, vs_is, dt_processamento
FROM bronze_positions
