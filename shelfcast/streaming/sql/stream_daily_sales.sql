-- uses: product_totals
SELECT *, (total_sold > 0)::INT AS sold FROM product_totals
