-- uses: conformed_headers, silver_line_items
SELECT file_name, extracted_at, h.invoice_number, subtotal, count(line_number) AS line_count,
       sum(line_total)::DECIMAL(28, 2) AS line_sum
FROM (SELECT DISTINCT * FROM conformed_headers WHERE invoice_number <> '') h
LEFT JOIN (SELECT DISTINCT * FROM silver_line_items) l
    ON l.invoice_number = h.invoice_number
    AND epoch_us(processed_at) - epoch_us(extracted_at) BETWEEN 0 AND 600000000
GROUP BY ALL
