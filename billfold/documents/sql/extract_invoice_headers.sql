-- uses: document_streams, labelled_lines, white_space
WITH typed AS (
    SELECT *, replace(stated, ',', '') AS digits, trim(replace(stated, '%', ''), blanks) AS whole,
           CASE WHEN regexp_full_match(digits, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN TRY_CAST(digits AS DOUBLE) END AS amount,
           CASE WHEN regexp_full_match(whole, '[+-]?\d+') THEN TRY_CAST(whole AS INTEGER) END AS rate
    FROM labelled_lines, white_space
)
SELECT file_name,
       arg_max(stated, line_no) FILTER (label = 'Invoice Number') AS invoice_number,
       arg_max(stated, line_no) FILTER (label = 'Invoice Date') AS invoice_date,
       arg_max(stated, line_no) FILTER (label = 'Currency') AS currency,
       arg_max(stated, line_no) FILTER (label = 'Vendor') AS vendor_name,
       arg_max(stated, line_no) FILTER (label = 'Vendor Address') AS vendor_address,
       arg_max(stated, line_no) FILTER (label = 'Customer') AS customer_name,
       arg_max(stated, line_no) FILTER (label = 'Customer Address') AS customer_address,
       arg_max(amount, line_no) FILTER (label = 'Subtotal') AS subtotal,
       arg_max(rate, line_no) FILTER (label = 'Tax Rate') AS tax_rate_pct,
       arg_max(amount, line_no) FILTER (label = 'Tax Amount') AS tax_amount,
       arg_max_null(amount, line_no) FILTER (label = 'Total Amount') AS total,
       CASE WHEN invoice_number IS NULL THEN 'FAILED'
            WHEN bool_or(label = 'Total Amount' AND amount IS NULL) THEN 'PARTIAL'
            ELSE 'SUCCESS' END AS extraction_status,
       if(invoice_number IS NULL, 0.0, 0.95)::DOUBLE AS extraction_confidence
FROM document_streams LEFT JOIN typed USING (file_name)
GROUP BY file_name
