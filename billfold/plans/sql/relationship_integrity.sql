-- uses: star_invoices, silver_line_items, vendor_entries, customer_entries, gold_dim_date
WITH sources (relationship, key) AS (
    SELECT 'invoice_vendor', if(vendor_name IS NULL, NULL, [vendor_name, vendor_address])
    FROM star_invoices
    UNION ALL
    SELECT 'invoice_customer', if(customer_name IS NULL, NULL, [customer_name, customer_address])
    FROM star_invoices
    UNION ALL
    SELECT 'invoice_date', if(date_key IS NULL, NULL, [date_key::VARCHAR]) FROM star_invoices
    UNION ALL
    SELECT 'line_invoice', if(invoice_number IS NULL, NULL, [invoice_number]) FROM silver_line_items
), targets (relationship, key) AS (
    SELECT 'invoice_vendor', [vendor_name, vendor_address] FROM vendor_entries
    UNION ALL SELECT 'invoice_customer', [customer_name, customer_address] FROM customer_entries
    UNION ALL SELECT 'invoice_date', [date_key::VARCHAR] FROM gold_dim_date
    UNION ALL
    SELECT 'line_invoice', if(invoice_number IS NULL, NULL, [invoice_number]) FROM star_invoices
), followed AS (
    SELECT *, true AS is_row FROM sources
    LEFT JOIN (SELECT *, count(*) AS found FROM targets GROUP BY ALL) USING (relationship, key)
), unused AS (
    SELECT relationship, count(*) AS unused_targets
    FROM targets ANTI JOIN sources USING (relationship, key) GROUP BY ALL
)
SELECT relationship, count(is_row) AS from_rows, count(is_row) - count(key) AS null_keys,
       count(key) - count(found) AS unmatched, count(*) FILTER (found = 1) AS "matched",
       count(*) FILTER (found > 1) AS ambiguous, coalesce(max(unused_targets), 0) AS unused_targets
FROM unnest(['invoice_vendor', 'invoice_customer', 'invoice_date', 'line_invoice']) r (relationship)
LEFT JOIN followed USING (relationship) LEFT JOIN unused USING (relationship)
GROUP BY relationship
