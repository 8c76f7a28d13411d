-- uses: validate_forecast_requests, answer_forecast_requests
SELECT
    request_id,
    'ok' AS status,
    count(*)::INT AS day_count,
    list([product.product_id FOR product IN answers.products] ORDER BY day) AS product_ids
FROM answer_forecast_requests AS answers
GROUP BY request_id
UNION ALL
SELECT request_id, 'rejected', NULL, NULL FROM validate_forecast_requests WHERE NOT is_valid
