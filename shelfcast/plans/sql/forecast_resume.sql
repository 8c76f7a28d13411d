-- uses: latest_forecast
SELECT day, product_id, step, sale_probability, will_sell::INT AS sold FROM latest_forecast
