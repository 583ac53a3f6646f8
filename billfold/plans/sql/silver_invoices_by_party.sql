-- uses: star_invoices
-- The silver invoices with names and addresses in place of the ids.
SELECT invoice_number, invoice_date, vendor_name, vendor_address, customer_name, customer_address,
       subtotal, tax_amount, total_amount, currency, extraction_confidence, extraction_status,
       is_total_missing, is_extraction_failed, extracted_at AS processed_at
FROM star_invoices
