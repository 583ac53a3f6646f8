-- uses: star_invoices, silver_line_items
SELECT customer_name, quarter_label, nullif(count(file_name), 0) AS invoice_count,
       sum(total_amount)::DECIMAL(28, 2) AS total_spend, sum(tax_amount)::DECIMAL(28, 2) AS total_tax,
       nullif(count(line_number), 0) AS line_item_count,
       sum(line_total)::DECIMAL(28, 2) AS total_line_item_spend
FROM (
    FROM star_invoices
    UNION ALL BY NAME
    FROM silver_line_items
    LEFT JOIN (SELECT DISTINCT invoice_number, customer_name, quarter_label FROM star_invoices)
        USING (invoice_number)
)
GROUP BY ALL
