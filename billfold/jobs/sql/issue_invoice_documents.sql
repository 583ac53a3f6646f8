-- uses: priced_drafts
SELECT invoice_number, invoice_date::VARCHAR AS invoice_date, vendor.name AS vendor_name,
       customer.name AS customer_name, num_line_items, subtotal::DOUBLE AS subtotal,
       tax_amount::DOUBLE AS tax_amount, total::DOUBLE AS total, currency, has_issue
FROM priced_drafts
