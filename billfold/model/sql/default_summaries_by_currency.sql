-- uses: star_invoices, silver_line_items
SELECT currency, sum(subtotal)::DECIMAL(28, 2) AS subtotal,
       sum(tax_amount)::DECIMAL(28, 2) AS tax_amount,
       sum(total_amount)::DECIMAL(28, 2) AS total_amount,
       avg(extraction_confidence) AS extraction_confidence,
       sum(quantity)::DECIMAL(28, 2) AS quantity, avg(unit_price)::DOUBLE AS unit_price,
       sum(line_total)::DECIMAL(28, 2) AS line_total
FROM (
    FROM star_invoices
    UNION ALL BY NAME
    FROM silver_line_items
    LEFT JOIN (SELECT DISTINCT invoice_number, currency FROM star_invoices) USING (invoice_number)
)
GROUP BY ALL
