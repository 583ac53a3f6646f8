-- uses: extract_document_lines, white_space
SELECT file_name, line_no, line, split_part(line, ':', 1) AS label,
       trim(substr(line, strpos(line, ':') + 1), blanks) AS stated,
       split_part(line, ':', 1) IN (
           'Invoice Number', 'Invoice Date', 'Currency', 'Vendor', 'Vendor Address', 'Customer',
           'Customer Address', 'Subtotal', 'Tax Rate', 'Tax Amount', 'Total Amount') AS is_known
FROM extract_document_lines, white_space
WHERE contains(line, ':')
