-- uses: star_invoices
WITH visuals (visual, member, names, figures) AS (
    SELECT 'cards', NULL::VARCHAR, ['Total_Spend', 'Invoice_Count', 'Avg_Invoice_Amount', 'Issue_Rate'],
           [sum(total_amount)::DOUBLE, nullif(count(*), 0), avg(total_amount),
            if(count(*) = 0, 0, nullif(count(*) FILTER (has_issues), 0) / count(*))]
    FROM star_invoices
    UNION ALL
    SELECT 'vendor_spend', vendor_name, ['Total_Spend'], [sum(total_amount)::DOUBLE]
    FROM star_invoices GROUP BY vendor_name
    UNION ALL
    SELECT 'customer_invoices', customer_name, ['Invoice_Count'], [count(*)::DOUBLE]
    FROM star_invoices GROUP BY customer_name
    UNION ALL
    SELECT 'quality', extraction_status, ['Invoice_Count', 'Total_Spend', 'Avg_Extraction_Confidence'],
           [count(*)::DOUBLE, sum(total_amount), avg(extraction_confidence)]
    FROM star_invoices GROUP BY extraction_status
)
SELECT *
FROM (SELECT visual, member, unnest(names) AS measure_name, unnest(figures) AS measure_value FROM visuals)
WHERE measure_value IS NOT NULL
