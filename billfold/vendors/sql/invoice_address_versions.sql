-- uses: current_headers, vendor_address_history
SELECT invoice_number, invoice_date, h.vendor_name, currency, total_amount, version_no,
       v.vendor_address
FROM current_headers h
LEFT JOIN vendor_address_history v
    ON v.vendor_name = h.vendor_name
    AND invoice_date >= valid_from AND invoice_date < coalesce(valid_to, 'infinity')
