-- uses: star_invoices
SELECT invoice_number, date_key, year::BIGINT AS year, quarter_label, month_label, vendor_name,
       vendor_address, customer_name, customer_address, subtotal, tax_amount, total_amount, currency,
       extraction_status, data_quality_status
FROM star_invoices
