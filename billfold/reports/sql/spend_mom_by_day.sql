-- uses: gold_dim_date, daily_spend
SELECT *,
       (coalesce(current_spend, 0) - previous_spend)::DOUBLE / nullif(previous_spend, 0) AS mom_change
FROM (
    SELECT d.date_key,
           (SELECT sum(spend)::DECIMAL(28, 2) FROM daily_spend s
            WHERE s.date_key BETWEEN date_trunc('month', d.date_key) AND d.date_key) AS current_spend,
           (SELECT sum(spend)::DECIMAL(28, 2) FROM daily_spend s
            WHERE s.date_key = d.date_key - INTERVAL 1 MONTH) AS previous_spend
    FROM gold_dim_date d
)
