-- uses: star_invoices
SELECT picked_column, picked_value, sum(total_amount)::DECIMAL(28, 2) AS total_spend,
       count(*) AS invoice_count, avg(total_amount)::DOUBLE AS avg_invoice_amount,
       nullif(count(*) FILTER (has_issues), 0) / count(*) AS issue_rate
FROM (
    SELECT *, unnest(['vendor_name', 'customer_name', 'extraction_status']) AS picked_column,
           unnest([vendor_name, customer_name, extraction_status]) AS picked_value
    FROM star_invoices
)
GROUP BY ALL
