-- uses: extract_invoice_headers, extract_line_items
SELECT file_name, h.invoice_number, vendor_name, total, extraction_status,
       count(line_number) AS line_items
FROM extract_invoice_headers h LEFT JOIN extract_line_items USING (file_name)
GROUP BY ALL
