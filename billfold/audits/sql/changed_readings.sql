-- uses: conformed_headers, current_headers
WITH first_headers AS (
    SELECT * FROM conformed_headers
    QUALIFY row_number() OVER (PARTITION BY invoice_number ORDER BY extracted_at, file_name) = 1
)
SELECT invoice_number,
       concat_ws(',',
           if(f.invoice_date IS DISTINCT FROM c.invoice_date, 'invoice_date', NULL),
           if(f.vendor_name IS DISTINCT FROM c.vendor_name, 'vendor_name', NULL),
           if(f.customer_name IS DISTINCT FROM c.customer_name, 'customer_name', NULL),
           if(f.currency IS DISTINCT FROM c.currency, 'currency', NULL),
           if(f.subtotal IS DISTINCT FROM c.subtotal, 'subtotal', NULL),
           if(f.tax_amount IS DISTINCT FROM c.tax_amount, 'tax_amount', NULL),
           if(f.total_amount IS DISTINCT FROM c.total_amount, 'total', NULL)) AS changed_fields,
       f.extracted_at AS first_extracted_at, c.extracted_at,
       f.total_amount AS first_total, c.total_amount AS current_total
FROM first_headers f JOIN current_headers c USING (invoice_number)
WHERE changed_fields <> ''
