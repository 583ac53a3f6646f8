-- uses: gold_dim_date, daily_spend
WITH period_days AS (
    SELECT *, max(date_key) OVER (PARTITION BY grain, period_label) AS final_day,
           count(*) OVER (PARTITION BY grain, period_label, last_day(date_key))
               = day(last_day(date_key)) AS is_whole
    FROM (
        SELECT date_key, unnest(['quarter', 'year', 'weekday', 'all']) AS grain,
               unnest([quarter_label, year::VARCHAR, day_name, 'all']) AS period_label
        FROM gold_dim_date
    )
), compared_days AS (
    SELECT grain, period_label, d.date_key, true AS is_current FROM period_days
    JOIN gold_dim_date d ON d.date_key BETWEEN date_trunc('month', final_day) AND final_day
    UNION
    SELECT grain, period_label, d.date_key, false FROM period_days p
    JOIN gold_dim_date d ON last_day(d.date_key) = last_day(p.date_key - INTERVAL 1 MONTH)
    WHERE is_whole OR d.date_key = p.date_key - INTERVAL 1 MONTH
)
SELECT grain, period_label, (sum(spend) FILTER (is_current))::DECIMAL(28, 2) AS current_spend,
       (sum(spend) FILTER (NOT is_current))::DECIMAL(28, 2) AS previous_spend,
       (coalesce(current_spend, 0) - previous_spend)::DOUBLE / nullif(previous_spend, 0) AS mom_change
FROM compared_days LEFT JOIN daily_spend USING (date_key)
GROUP BY grain, period_label
