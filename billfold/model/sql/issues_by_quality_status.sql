-- uses: star_invoices
SELECT currency, data_quality_status, invoice_count, invoices_with_issues,
       invoices_with_issues / invoice_count AS issue_rate
FROM (SELECT currency, data_quality_status, count(*) AS invoice_count FROM star_invoices GROUP BY ALL)
LEFT JOIN (
    SELECT currency, count(*) AS invoices_with_issues FROM star_invoices WHERE has_issues GROUP BY ALL
) USING (currency)
