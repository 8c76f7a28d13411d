-- uses: holdout_scores
SELECT
    bin::INT AS bin,
    count(sold) AS row_count,
    count(*) FILTER (sold = 1) AS sold_rows,
    avg(sale_probability) AS mean_probability,
    avg(sold) AS sale_rate
FROM range(10) AS bins (bin)
LEFT JOIN holdout_scores ON bin = least(floor(10 * sale_probability), 9)
GROUP BY bin
