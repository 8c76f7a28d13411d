-- uses: latest_forecast_after_changes
SELECT day, place::INT AS rank, product_id, sale_probability, will_sell
FROM latest_forecast_after_changes
WHERE step <= 10 AND place <= 5
