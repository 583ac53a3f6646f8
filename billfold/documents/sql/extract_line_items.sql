-- uses: item_candidates
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS line_number,
       invoice_number, description, quantity, unit_price, line_total
FROM item_candidates WHERE reason IS NULL
