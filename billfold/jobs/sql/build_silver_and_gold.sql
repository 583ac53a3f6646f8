-- uses: star_invoices, silver_line_items, vendor_entries, customer_entries, gold_dim_date
SELECT unnest(names) AS table_name, row_count, control_total::DECIMAL(28, 2) AS control_total
FROM (
    SELECT ['silver_invoices', 'gold_fact_invoices'] AS names, count(*) AS row_count,
           sum(total_amount) AS control_total
    FROM star_invoices
    UNION ALL
    SELECT ['silver_line_items', 'gold_fact_line_items'], count(*), sum(line_total)
    FROM silver_line_items
    UNION ALL SELECT ['silver_vendors', 'gold_dim_vendor'], count(*), NULL FROM vendor_entries
    UNION ALL SELECT ['silver_customers', 'gold_dim_customer'], count(*), NULL FROM customer_entries
    UNION ALL SELECT ['gold_dim_date'], count(*), NULL FROM gold_dim_date
    UNION ALL SELECT ['extracted_invoices'], count(*), NULL FROM extracted_invoices
    UNION ALL SELECT ['extracted_line_items'], count(*), NULL FROM extracted_line_items
    UNION ALL SELECT ['invoice_metadata'], count(*), NULL FROM invoice_metadata
)
