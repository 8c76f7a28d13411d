-- uses: recent_history, recursive_forecast
SELECT day, product_id, -days_back AS step, total_sold, NULL::DOUBLE AS sale_probability, sold
FROM recent_history
UNION ALL
SELECT day, product_id, step, NULL, sale_probability, sold FROM recursive_forecast
