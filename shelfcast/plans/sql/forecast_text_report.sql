-- uses: forecast_days, latest_forecast
SELECT day, 0 AS line_no, strftime(day, '--- %Y-%m-%d (%A) ---') AS line
FROM forecast_days
WHERE step <= 10
UNION ALL
SELECT day, 1, ' (No se esperan ventas significativas)'
FROM forecast_days ANTI JOIN latest_forecast USING (step)
WHERE step <= 10
UNION ALL
SELECT
    day,
    place::INT,
    printf('  - Producto ID: %-3d | Probabilidad: %5.1f%%', product_id, sale_probability * 100)
FROM latest_forecast
WHERE step <= 10 AND place <= 5
