-- uses: star_invoices
SELECT vendor_name, nullif(count(*) FILTER (year = 2025), 0) AS invoice_count,
       nullif(count(*) FILTER (year = 2025 AND has_issues), 0) AS invoices_with_issues,
       if(invoice_count IS NULL, 0, invoices_with_issues / invoice_count) AS issue_rate
FROM star_invoices GROUP BY vendor_name
