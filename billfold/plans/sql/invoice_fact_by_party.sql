-- uses: star_invoices
-- The invoice fact with names and addresses in place of the ids.
SELECT invoice_number, date_key, vendor_name, vendor_address, customer_name, customer_address,
       subtotal, tax_amount, total_amount, currency, extraction_confidence, extraction_status,
       is_total_missing, is_extraction_failed, data_quality_status
FROM star_invoices
