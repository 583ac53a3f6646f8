-- uses: silver_line_items
SELECT DISTINCT * FROM silver_line_items WHERE invoice_number <> ''
QUALIFY processed_at = max(processed_at) OVER (PARTITION BY invoice_number)
