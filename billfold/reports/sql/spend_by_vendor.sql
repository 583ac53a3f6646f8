-- uses: star_invoices
SELECT vendor_name, sum(total_amount)::DECIMAL(28, 2) AS total_spend,
       sum(total_amount)::DOUBLE / 1000000 AS spend_millions
FROM star_invoices WHERE total_amount IS NOT NULL GROUP BY ALL
