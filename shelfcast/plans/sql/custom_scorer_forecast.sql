-- labels holds a product's last 30, newest first.
WITH RECURSIVE totals AS (
    SELECT l_partkey AS product_id, o_orderdate::DATE AS day, sum(l_quantity) AS total
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey
    GROUP BY product_id, day
),
look_back AS (
    SELECT p_partkey AS product_id, (SELECT max(day) FROM totals) - unnest(range(30))::INT AS day
    FROM part
),
steps AS (
    SELECT
        max(day) AS day,
        product_id,
        0 AS step,
        NULL::DOUBLE AS sale_probability,
        list(coalesce(total > 0 AND NOT isnan(total), false)::INT ORDER BY day DESC) AS labels
    FROM look_back LEFT JOIN totals USING (product_id, day)
    GROUP BY product_id
    UNION ALL
    SELECT day + 1, product_id, step + 1, points / 64, list_prepend((points > 32)::INT, labels[:29])
    FROM (
        SELECT
            *,
            least(
                64,
                8 * ((product_id % 4 + 4) % 4) + 16 * labels[1] + 4 * list_sum(labels[:7])
                + list_sum(labels) + 12 * (isodow(day + 1) >= 6)::INT
            ) AS points
        FROM steps
        WHERE step < 30
    )
)
SELECT day, product_id, step, sale_probability, labels[1] AS sold FROM steps WHERE step > 0
