-- uses: extract_invoice_headers, extract_line_items
WITH invoices AS (
    SELECT invoice_number, vendor_name, total IS NULL OR extraction_status = 'FAILED' AS has_issues,
           TRY_CAST(total::VARCHAR AS DECIMAL(18, 2)) AS total_amount
    FROM extract_invoice_headers
    LEFT JOIN (SELECT DISTINCT vendor_name, vendor_address FROM extract_invoice_headers)
        USING (vendor_name)
    LEFT JOIN (SELECT DISTINCT customer_name, customer_address FROM extract_invoice_headers)
        USING (customer_name)
), lines AS (
    SELECT vendor_name, line_number, TRY_CAST(line_total::VARCHAR AS DECIMAL(18, 2)) AS line_total
    FROM extract_line_items
    LEFT JOIN (SELECT DISTINCT invoice_number, vendor_name FROM invoices) USING (invoice_number)
)
SELECT vendor_name, nullif(count(has_issues), 0) AS invoice_count,
       nullif(count(*) FILTER (has_issues), 0) AS invoices_with_issues,
       sum(total_amount)::DECIMAL(28, 2) AS total_spend,
       nullif(count(line_number), 0) AS line_item_count,
       sum(line_total)::DECIMAL(28, 2) AS total_line_item_spend
FROM (FROM invoices UNION ALL BY NAME FROM lines) GROUP BY ALL
