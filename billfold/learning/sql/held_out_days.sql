-- uses: gold_dim_date, star_invoices
-- The rows of forecast_daily_spend, without the learned columns.
WITH days AS (
    SELECT date_key, coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS actual_spend,
           row_number() OVER (ORDER BY date_key DESC) AS age
    FROM gold_dim_date LEFT JOIN star_invoices USING (date_key) GROUP BY date_key
)
SELECT date_key, actual_spend,
       (SELECT avg(actual_spend) FROM days WHERE age BETWEEN 29 AND 56) AS baseline_spend
FROM days WHERE age <= 28 AND (SELECT count(*) FROM days) >= 56
