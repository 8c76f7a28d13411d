-- uses: next_day_features, latest_forecast
SELECT product_id, day, sold_lag_1, sold_last_7, sold_last_30, sale_probability, place AS rank
FROM next_day_features JOIN latest_forecast USING (product_id, day)
