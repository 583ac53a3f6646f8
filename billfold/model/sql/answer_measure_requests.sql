-- uses: star_invoices, silver_line_items, gold_dim_date
WITH entries AS (
    SELECT request_id, unnest(filters).column_name AS column_name,
           unnest(filters).match_value AS match_value
    FROM measure_requests
), wanted AS (
    SELECT request_id, measure_name,
           list(match_value) FILTER (column_name = 'Vendors.vendor_name') AS vendors,
           list(match_value) FILTER (column_name = 'Vendors.vendor_address') AS addresses,
           list(match_value) FILTER (column_name = 'Customers.customer_name') AS customers,
           list(match_value) FILTER (column_name = 'Invoices.currency') AS currencies,
           list(match_value) FILTER (column_name = 'Invoices.extraction_status') AS statuses,
           list(match_value) FILTER (column_name = 'Invoices.data_quality_status') AS qualities,
           list(match_value) FILTER (column_name = 'Date.year') AS year_texts,
           list(match_value) FILTER (column_name = 'Date.quarter_label') AS quarter_labels,
           list(match_value) FILTER (column_name = 'Date.month_label') AS month_labels,
           list(match_value) FILTER (column_name = 'Line_Items.description') AS descriptions,
           len(flatten([vendors, addresses, customers, currencies, statuses, qualities, year_texts,
                        quarter_labels, month_labels])) AS invoice_filters,
           count(entries.request_id) = invoice_filters + coalesce(len(descriptions), 0)
               AND coalesce(measure_name IN (
                   'Total_Spend', 'Invoice_Count', 'Avg_Invoice_Amount', 'Invoices_with_Issues',
                   'Issue_Rate', 'Avg_Extraction_Confidence', 'Failed_Extractions', 'Total_Tax',
                   'Spend_MoM_Change', 'Total_Line_Item_Spend', 'Line_Item_Count'), false) AS is_valid
    FROM measure_requests LEFT JOIN entries USING (request_id)
    GROUP BY request_id, measure_name
), judged AS (
    SELECT request_id, i.*,
           statuses IS NULL OR list_contains(statuses, extraction_status) AS by_status,
           qualities IS NULL OR list_contains(qualities, data_quality_status) AS by_quality,
           (year_texts IS NULL OR list_contains(year_texts, year::VARCHAR))
               AND (quarter_labels IS NULL OR list_contains(quarter_labels, quarter_label))
               AND (month_labels IS NULL OR list_contains(month_labels, month_label)) AS by_date,
           by_status AND by_quality AND by_date AS passes
    FROM wanted, star_invoices i
    WHERE (vendors IS NULL OR list_contains(vendors, vendor_name))
      AND (addresses IS NULL OR list_contains(addresses, vendor_address))
      AND (customers IS NULL OR list_contains(customers, customer_name))
      AND (currencies IS NULL OR list_contains(currencies, currency))
), of_invoices AS (
    SELECT request_id, sum(total_amount) FILTER (passes) AS spend,
           nullif(count(*) FILTER (passes), 0) AS invoices,
           avg(total_amount) FILTER (passes) AS amount,
           nullif(count(*) FILTER (has_issues AND by_status AND by_date), 0) AS issues,
           avg(extraction_confidence) FILTER (passes) AS confidence,
           nullif(count(*) FILTER (is_extraction_failed AND by_quality AND by_date), 0) AS failed,
           sum(tax_amount) FILTER (passes) AS tax
    FROM judged GROUP BY ALL
), period_days AS (
    SELECT request_id, date_key, max(date_key) OVER (PARTITION BY request_id) AS final_day,
           count(*) OVER (PARTITION BY request_id, month_label) = day(last_day(date_key)) AS is_whole
    FROM wanted, gold_dim_date
    WHERE measure_name = 'Spend_MoM_Change'
      AND (year_texts IS NULL OR list_contains(year_texts, year::VARCHAR))
      AND (quarter_labels IS NULL OR list_contains(quarter_labels, quarter_label))
      AND (month_labels IS NULL OR list_contains(month_labels, month_label))
), compared_days AS (
    SELECT request_id, d.date_key, true AS is_current FROM period_days p
    JOIN gold_dim_date d ON d.date_key BETWEEN date_trunc('month', final_day) AND final_day
    UNION
    SELECT request_id, d.date_key, false FROM period_days p
    JOIN gold_dim_date d ON last_day(d.date_key) = last_day(p.date_key - INTERVAL 1 MONTH)
    WHERE is_whole OR d.date_key = p.date_key - INTERVAL 1 MONTH
), of_periods AS (
    SELECT request_id, coalesce(sum(total_amount) FILTER (is_current), 0)
               / nullif(sum(total_amount) FILTER (NOT is_current), 0) - 1 AS change
    FROM compared_days JOIN judged USING (request_id, date_key)
    WHERE by_status AND by_quality GROUP BY ALL
), of_lines AS (
    SELECT w.request_id, sum(line_total) AS line_spend, count(*) AS lines
    FROM wanted w, silver_line_items l
    WHERE measure_name LIKE '%Line_Item%'
      AND (descriptions IS NULL OR list_contains(descriptions, description))
      AND (invoice_filters = 0 OR EXISTS (
          FROM judged j
          WHERE j.request_id = w.request_id AND j.invoice_number = l.invoice_number AND passes))
    GROUP BY ALL
)
SELECT request_id, if(is_valid, 'answered', 'rejected') AS status,
       CASE if(is_valid, measure_name, NULL)
           WHEN 'Total_Spend' THEN spend::DOUBLE
           WHEN 'Invoice_Count' THEN invoices
           WHEN 'Avg_Invoice_Amount' THEN amount
           WHEN 'Invoices_with_Issues' THEN issues
           WHEN 'Issue_Rate' THEN if(invoices IS NULL, 0, issues / invoices)
           WHEN 'Avg_Extraction_Confidence' THEN confidence
           WHEN 'Failed_Extractions' THEN failed
           WHEN 'Total_Tax' THEN tax
           WHEN 'Spend_MoM_Change' THEN change
           WHEN 'Total_Line_Item_Spend' THEN line_spend
           WHEN 'Line_Item_Count' THEN lines END AS measure_value
FROM wanted
LEFT JOIN of_invoices USING (request_id)
LEFT JOIN of_periods USING (request_id)
LEFT JOIN of_lines USING (request_id)
