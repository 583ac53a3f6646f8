SELECT DISTINCT vendor_name, vendor_address FROM extracted_invoices WHERE vendor_name IS NOT NULL
