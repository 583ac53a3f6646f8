-- uses: silver_line_items
SELECT * EXCLUDE (processed_at) FROM silver_line_items
