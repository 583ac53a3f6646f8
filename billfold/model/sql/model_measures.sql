-- uses: star_invoices, silver_line_items, spend_mom_by_period
SELECT sum(total_amount)::DECIMAL(28, 2) AS total_spend,
       nullif(count(*), 0) AS invoice_count,
       avg(total_amount)::DOUBLE AS avg_invoice_amount,
       nullif(count(*) FILTER (has_issues), 0) AS invoices_with_issues,
       if(invoice_count IS NULL, 0, invoices_with_issues / invoice_count) AS issue_rate,
       avg(extraction_confidence) AS avg_extraction_confidence,
       nullif(count(*) FILTER (is_extraction_failed), 0) AS failed_extractions,
       sum(tax_amount)::DECIMAL(28, 2) AS total_tax,
       (SELECT mom_change FROM spend_mom_by_period WHERE grain = 'all') AS spend_mom_change,
       (SELECT sum(line_total)::DECIMAL(28, 2) FROM silver_line_items) AS total_line_item_spend,
       (SELECT nullif(count(*), 0) FROM silver_line_items) AS line_item_count
FROM star_invoices
