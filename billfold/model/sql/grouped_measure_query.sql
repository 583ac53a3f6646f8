-- uses: star_invoices, silver_line_items, compared_month_days
-- The default question: all measures per month and currency.
WITH of_invoices AS (
    SELECT month_label, currency, sum(total_amount) AS spend, count(*) AS invoices,
           avg(total_amount) AS amount, nullif(count(*) FILTER (has_issues), 0) AS issues,
           avg(extraction_confidence) AS confidence,
           nullif(count(*) FILTER (is_extraction_failed), 0) AS failed, sum(tax_amount) AS tax
    FROM star_invoices GROUP BY ALL
), of_periods AS (
    SELECT d.month_label, currency,
           coalesce(sum(total_amount) FILTER (is_current), 0)
               / nullif(sum(total_amount) FILTER (NOT is_current), 0) - 1 AS change
    FROM compared_month_days d JOIN star_invoices USING (date_key)
    GROUP BY ALL HAVING change IS NOT NULL
), of_lines AS (
    SELECT month_label, currency, sum(line_total) AS line_spend, count(*) AS lines
    FROM silver_line_items
    LEFT JOIN (SELECT DISTINCT invoice_number, month_label, currency FROM star_invoices)
        USING (invoice_number)
    GROUP BY ALL
)
SELECT month_label, currency, max(spend)::DECIMAL(28, 2) AS total_spend,
       max(invoices) AS invoice_count, max(amount)::DOUBLE AS avg_invoice_amount,
       max(issues) AS invoices_with_issues,
       if(max(invoices) IS NULL, 0, max(issues) / max(invoices)) AS issue_rate,
       max(confidence) AS avg_extraction_confidence, max(failed) AS failed_extractions,
       max(tax)::DECIMAL(28, 2) AS total_tax, max(change)::DOUBLE AS spend_mom_change,
       max(line_spend)::DECIMAL(28, 2) AS total_line_item_spend, max(lines) AS line_item_count
FROM (FROM of_invoices UNION ALL BY NAME FROM of_periods UNION ALL BY NAME FROM of_lines)
GROUP BY ALL
