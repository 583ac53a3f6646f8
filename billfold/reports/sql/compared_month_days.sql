-- uses: gold_dim_date
-- For each month, its own days and the days of the month before that it is compared with.
WITH days AS (
    SELECT month_label, date_trunc('month', date_key)::DATE AS month_start, date_key,
           count(*) OVER (PARTITION BY month_label) = day(last_day(date_key)) AS is_whole
    FROM gold_dim_date
)
SELECT month_label, month_start, date_key, true AS is_current FROM days
UNION
SELECT p.month_label, p.month_start, d.date_key, false
FROM days p JOIN days d ON d.month_start = p.month_start - INTERVAL 1 MONTH
WHERE p.is_whole OR d.date_key = p.date_key - INTERVAL 1 MONTH
