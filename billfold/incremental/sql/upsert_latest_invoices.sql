-- uses: current_headers
SELECT invoice_number, file_name, invoice_date, vendor_name, customer_name, currency, total_amount,
       extraction_status, first_extracted_at, extracted_at
FROM current_headers
JOIN (
    SELECT invoice_number, min(extracted_at) AS first_extracted_at FROM extracted_invoices GROUP BY ALL
) USING (invoice_number)
