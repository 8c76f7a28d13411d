-- uses: daily_panel
SELECT day, product_id, (max(day) OVER () - day)::INT AS days_back, total_sold, sold
FROM daily_panel
QUALIFY days_back <= 30
