-- uses: silver_line_items, star_invoices
SELECT description, count(*) AS line_item_count, count(DISTINCT invoice_number) AS invoice_numbers,
       sum(line_total)::DECIMAL(28, 2) AS total_line_item_spend
FROM silver_line_items
WHERE invoice_number IN (
    SELECT invoice_number FROM star_invoices
    WHERE quarter_label = 'Q2 2025' AND vendor_name IS NOT NULL AND currency = 'USD' AND NOT has_issues
)
GROUP BY ALL
