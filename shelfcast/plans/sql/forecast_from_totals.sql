-- uses: latest_forecast
SELECT day, product_id, step, sale_probability, will_sell, if(place <= 5, place, NULL)::INT AS rank
FROM latest_forecast
WHERE step <= 10
