-- uses: gold_dim_date, star_invoices
SELECT currency, d.date_key,
       (sum(total_amount) FILTER (i.date_key = d.date_key))::DECIMAL(28, 2) AS day_spend,
       sum(total_amount)::DECIMAL(28, 2) AS mtd_spend
FROM gold_dim_date d
JOIN star_invoices i ON i.month_label = d.month_label AND i.date_key <= d.date_key
WHERE total_amount IS NOT NULL
GROUP BY ALL
