-- The 30-day forecast from the last day, each row with the record that is published for it.
-- uses: forecasts_by_origin
SELECT
    *,
    {
        'product_id': product_id,
        'sale_probability': printf('%.4f', sale_probability)::DOUBLE,
        'will_sell': will_sell
    } AS published
FROM forecasts_by_origin
WHERE days_back = 0
