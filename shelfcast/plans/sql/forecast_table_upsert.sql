-- uses: forecasts_by_origin
SELECT day, product_id, origin_day, step, sale_probability, will_sell
FROM forecasts_by_origin
WHERE days_back IN (0, 7, 14) AND step <= 10
QUALIFY origin_day = max(origin_day) OVER (PARTITION BY day, product_id)
