-- uses: document_streams, extract_document_lines, extract_invoice_headers, extract_line_items
SELECT * FROM (
    SELECT file_name,
           CASE WHEN stream IS NULL THEN 'skipped_name'
                WHEN stream = '' THEN 'no_stream'
                WHEN file_name NOT IN (SELECT file_name FROM extract_document_lines) THEN 'no_text'
                WHEN coalesce(invoice_number, '') = '' THEN 'no_number'
                WHEN extraction_status = 'PARTIAL' THEN 'unreadable_total'
                WHEN total IS NULL THEN 'no_total'
                WHEN file_name NOT IN (SELECT file_name FROM extract_line_items) THEN 'no_items'
           END AS reason,
           octet_length(content) AS size_bytes
    FROM invoice_files
    LEFT JOIN document_streams USING (file_name)
    LEFT JOIN extract_invoice_headers USING (file_name)
)
WHERE reason IS NOT NULL
