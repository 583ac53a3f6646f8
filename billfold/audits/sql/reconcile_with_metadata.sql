-- uses: current_headers, issued_invoices
SELECT invoice_number,
       CASE WHEN h.invoice_number IS NULL THEN 'not_extracted'
            WHEN m.invoice_number IS NULL THEN 'not_issued' ELSE 'differs' END AS finding,
       CASE WHEN finding = 'differs' THEN concat_ws(',',
           if(h.invoice_date IS DISTINCT FROM m.invoice_date, 'invoice_date', NULL),
           if(h.vendor_name IS DISTINCT FROM m.vendor_name, 'vendor_name', NULL),
           if(h.customer_name IS DISTINCT FROM m.customer_name, 'customer_name', NULL),
           if(h.currency IS DISTINCT FROM m.currency, 'currency', NULL),
           if(h.subtotal IS DISTINCT FROM m.subtotal, 'subtotal', NULL),
           if(h.tax_amount IS DISTINCT FROM m.tax_amount, 'tax_amount', NULL),
           if(h.total_amount IS DISTINCT FROM m.total, 'total', NULL)) END AS differing_fields,
       m.total AS issued_total, h.total_amount AS extracted_total
FROM current_headers h FULL JOIN issued_invoices m USING (invoice_number)
WHERE differing_fields IS DISTINCT FROM ''
