-- uses: star_invoices
SELECT date_key, sum(total_amount) AS spend FROM star_invoices GROUP BY ALL
