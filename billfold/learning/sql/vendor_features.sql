-- uses: star_invoices
-- The rows of segment_vendors, without the learned columns.
SELECT vendor_name, ln(count(*)) AS log_count, ln(avg(total_amount)) AS log_amount,
       avg(has_issues::INTEGER) AS issue_share
FROM star_invoices WHERE vendor_name IS NOT NULL
GROUP BY ALL HAVING count(*) >= 5 AND avg(total_amount) > 0
