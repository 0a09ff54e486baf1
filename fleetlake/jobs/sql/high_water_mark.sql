-- Greatest snapshot time already in silver.
SELECT max(dt_delta) AS mark FROM silver_positions
