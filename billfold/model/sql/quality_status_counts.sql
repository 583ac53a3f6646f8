-- uses: star_invoices
SELECT data_quality_status, count(*) AS invoice_count,
       sum(total_amount)::DECIMAL(28, 2) AS total_spend
FROM star_invoices GROUP BY ALL
