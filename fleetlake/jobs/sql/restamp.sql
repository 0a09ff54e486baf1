-- Silver rows with the single run time 2025-03-20 12:00 UTC.
SELECT p, dt_delta, ta, TIMESTAMPTZ '2025-03-20 12:00:00+00' AS dt_processamento FROM silver_positions
