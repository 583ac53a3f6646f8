-- uses: current_headers, current_line_totals, issued_invoices
WITH fields AS (
    SELECT ['invoice_date', 'vendor_name', 'customer_name', 'currency', 'subtotal', 'tax_amount',
            'total', 'num_line_items', 'has_issue'] AS names
), pairs AS (
    SELECT invoice_number, unnest(names) AS field_name,
           unnest([h.invoice_date::VARCHAR, h.vendor_name, h.customer_name, h.currency,
                   h.subtotal::VARCHAR, h.tax_amount::VARCHAR, h.total_amount::VARCHAR,
                   coalesce(line_count, 0)::VARCHAR, h.has_issues::VARCHAR]) AS extracted,
           unnest([m.invoice_date::VARCHAR, m.vendor_name, m.customer_name, m.currency,
                   m.subtotal::VARCHAR, m.tax_amount::VARCHAR, m.total::VARCHAR,
                   m.num_line_items::VARCHAR, m.has_issue::VARCHAR]) AS issued
    FROM fields, current_headers h
    JOIN issued_invoices m USING (invoice_number)
    LEFT JOIN current_line_totals USING (invoice_number)
)
SELECT field_name, count(invoice_number) AS compared,
       count(invoice_number) FILTER (extracted IS NOT DISTINCT FROM issued) AS correct,
       count(issued) FILTER (extracted IS NULL) AS missing,
       count(extracted) FILTER (extracted IS DISTINCT FROM issued) AS wrong,
       correct / nullif(compared, 0) AS accuracy
FROM (SELECT unnest(names) AS field_name FROM fields) LEFT JOIN pairs USING (field_name)
GROUP BY field_name
