-- uses: item_candidates
SELECT file_name, line_no, invoice_number, line, reason FROM item_candidates WHERE reason IS NOT NULL
