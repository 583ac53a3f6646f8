-- uses: star_invoices
SELECT label_column, label,
       (row_number() OVER (PARTITION BY label_column
                           ORDER BY min(month_number) NULLS FIRST, min(year)))::INTEGER AS sort_position,
       count(*) AS invoice_count, sum(total_amount)::DECIMAL(28, 2) AS total_spend
FROM (
    SELECT *, unnest(['month_name', 'month_label']) AS label_column,
           unnest([month_name, month_label]) AS label
    FROM star_invoices
)
GROUP BY label_column, label
