-- uses: compared_month_days, daily_spend
SELECT month_label, (sum(spend) FILTER (is_current))::DECIMAL(28, 2) AS current_spend,
       (sum(spend) FILTER (NOT is_current))::DECIMAL(28, 2) AS previous_spend,
       (coalesce(current_spend, 0) - previous_spend)::DOUBLE / nullif(previous_spend, 0) AS mom_change
FROM compared_month_days LEFT JOIN daily_spend USING (date_key)
GROUP BY month_label
