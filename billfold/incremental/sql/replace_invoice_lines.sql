-- uses: current_lines
SELECT invoice_number, line_number, description, quantity, unit_price, line_total,
       processed_at AS extracted_at
FROM current_lines
