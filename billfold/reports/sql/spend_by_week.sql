-- uses: gold_dim_date, star_invoices
SELECT d.year, d.week_of_year, count(DISTINCT d.date_key)::INTEGER AS calendar_days,
       count(DISTINCT i.date_key)::INTEGER AS active_days,
       nullif(count(i.date_key), 0) AS invoice_count, sum(total_amount)::DECIMAL(28, 2) AS total_spend
FROM gold_dim_date d LEFT JOIN star_invoices i ON i.date_key = d.date_key
GROUP BY ALL
