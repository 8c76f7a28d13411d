-- uses: product_totals_after_changes
SELECT product_id, day, total_sold FROM product_totals_after_changes
