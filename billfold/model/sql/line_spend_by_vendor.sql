-- uses: star_invoices, silver_line_items
SELECT vendor_name, count(*) AS line_item_count,
       sum(line_total)::DECIMAL(28, 2) AS total_line_item_spend
FROM silver_line_items
LEFT JOIN (SELECT DISTINCT invoice_number, vendor_name FROM star_invoices) USING (invoice_number)
GROUP BY ALL
