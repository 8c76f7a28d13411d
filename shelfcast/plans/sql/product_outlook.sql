-- uses: latest_forecast, next_day_features
SELECT
    product_id,
    (count(*) FILTER (will_sell))::INT AS predicted_sale_days,
    min(ahead.day) FILTER (will_sell) AS first_sale_day,
    avg(sale_probability) AS mean_probability,
    max(sale_probability) AS best_probability,
    first(ahead.day ORDER BY sale_probability DESC, step) AS best_day,
    (count(*) FILTER (place <= 5))::INT AS top_5_days,
    any_value(sold_last_30)::INT AS recent_sale_days
FROM latest_forecast AS ahead JOIN next_day_features USING (product_id)
GROUP BY product_id
