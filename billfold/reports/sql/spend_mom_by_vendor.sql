-- uses: compared_month_days, star_invoices
SELECT vendor_name, month_start,
       (sum(total_amount) FILTER (is_current))::DECIMAL(28, 2) AS current_spend,
       (sum(total_amount) FILTER (NOT is_current))::DECIMAL(28, 2) AS previous_spend,
       (coalesce(current_spend, 0) - previous_spend)::DOUBLE / nullif(previous_spend, 0) AS mom_change
FROM compared_month_days JOIN star_invoices USING (date_key)
WHERE total_amount IS NOT NULL
GROUP BY vendor_name, month_start
