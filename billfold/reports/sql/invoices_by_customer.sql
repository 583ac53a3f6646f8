-- uses: star_invoices
SELECT customer_name, count(*) AS invoice_count,
       count(*) / (SELECT count(*) FROM star_invoices) AS share
FROM star_invoices GROUP BY customer_name
