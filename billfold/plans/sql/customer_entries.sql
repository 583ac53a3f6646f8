SELECT DISTINCT customer_name, customer_address FROM extracted_invoices WHERE customer_name IS NOT NULL
