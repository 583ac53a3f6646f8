-- uses: current_headers
WITH latest AS (
    SELECT DISTINCT * FROM extracted_line_items WHERE invoice_number <> ''
    QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY invoice_number)
), wrong AS (
    SELECT invoice_number, quantity * unit_price AS product,
           TRY_CAST(line_total::VARCHAR AS DECIMAL(18, 2))::DECIMAL(28, 2)
               - if(abs(product) < 1e16, product, NULL)::VARCHAR::DECIMAL(18, 2) AS excess
    FROM latest WHERE abs(product - line_total) > 0.01::DOUBLE
)
SELECT vendor_name, currency, count(*) AS mismatched_lines,
       count(DISTINCT invoice_number) AS invoices,
       sum(if(excess > 0, excess, 0))::DECIMAL(28, 2) AS overbilled,
       sum(if(excess < 0, -excess, 0))::DECIMAL(28, 2) AS underbilled
FROM wrong LEFT JOIN current_headers USING (invoice_number)
GROUP BY ALL
