-- uses: conformed_headers
SELECT vendor_name, date_trunc('month', invoice_date)::DATE AS month_start, count(*) AS invoice_count,
       count(*) FILTER (has_issues) AS invoices_with_issues,
       sum(total_amount)::DECIMAL(28, 2) AS total_spend
FROM (SELECT DISTINCT * FROM conformed_headers) GROUP BY ALL
