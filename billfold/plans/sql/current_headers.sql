-- uses: conformed_headers
SELECT * FROM conformed_headers WHERE invoice_number <> ''
QUALIFY row_number() OVER (PARTITION BY invoice_number ORDER BY extracted_at DESC, file_name DESC) = 1
