-- uses: star_invoices
SELECT grouping(extraction_status) = 1 AS is_total, extraction_status, count(*) AS invoice_count,
       sum(total_amount)::DECIMAL(28, 2) AS total_spend,
       avg(extraction_confidence) AS avg_extraction_confidence
FROM star_invoices GROUP BY ROLLUP (extraction_status) HAVING count(*) > 0
