-- uses: current_headers
SELECT customer_name, currency, count(*) AS invoice_count,
       sum(total_amount)::DECIMAL(28, 2) AS total_spend
FROM current_headers GROUP BY ALL
