-- uses: conformed_headers, vendor_entries, customer_entries, gold_dim_date
-- The invoice fact with its dimension attributes in place of the ids.
SELECT h.* EXCLUDE (vendor_address, customer_address), v.vendor_address, c.customer_address, d.*,
       if(has_issues, 'Has Issues', 'Clean') AS data_quality_status
FROM conformed_headers h
LEFT JOIN vendor_entries v ON v.vendor_name = h.vendor_name
LEFT JOIN customer_entries c ON c.customer_name = h.customer_name
LEFT JOIN gold_dim_date d ON d.date_key = h.invoice_date
