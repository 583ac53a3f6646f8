-- uses: conformed_headers
WITH days AS (
    SELECT vendor_name, invoice_date,
           first(vendor_address ORDER BY extracted_at DESC, file_name DESC) AS vendor_address
    FROM conformed_headers
    WHERE vendor_name <> '' AND vendor_address <> '' AND invoice_date IS NOT NULL
    GROUP BY ALL
), stretches AS (
    SELECT *, row_number() OVER (PARTITION BY vendor_name ORDER BY invoice_date)
              - row_number() OVER (PARTITION BY vendor_name, vendor_address ORDER BY invoice_date)
              AS stretch
    FROM days
)
SELECT vendor_name, (row_number() OVER versions)::INTEGER AS version_no, vendor_address,
       min(invoice_date) AS valid_from, lead(min(invoice_date)) OVER versions AS valid_to,
       count(*)::INTEGER AS invoice_days
FROM stretches GROUP BY vendor_name, vendor_address, stretch
WINDOW versions AS (PARTITION BY vendor_name ORDER BY min(invoice_date))
