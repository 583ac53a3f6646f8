-- uses: vendor_entries, customer_entries, star_invoices
WITH stored AS (
    SELECT 'vendor_name' AS key_column, vendor_name AS key_value FROM vendor_entries
    UNION ALL SELECT 'customer_name', customer_name FROM customer_entries
    UNION ALL SELECT 'invoice_number', invoice_number FROM star_invoices
), extracted AS (
    SELECT unnest(['vendor_name', 'customer_name', 'invoice_number']) AS key_column,
           unnest([vendor_name, customer_name, invoice_number]) AS key_value
    FROM extracted_invoices
)
SELECT *
FROM (SELECT *, count(*) AS occurrences FROM stored GROUP BY ALL)
JOIN (SELECT *, count(*) AS source_rows FROM extracted GROUP BY ALL) USING (key_column, key_value)
WHERE occurrences > 1
