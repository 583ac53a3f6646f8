-- uses: star_invoices
WITH picked AS (
    SELECT vendor_name AS picked_vendor FROM star_invoices WHERE vendor_name IS NOT NULL
    GROUP BY vendor_name ORDER BY count(*) DESC, vendor_name LIMIT 1
), members AS (
    SELECT *, unnest(['customer_invoices', 'quality']) AS visual,
           unnest([customer_name, extraction_status]) AS member
    FROM star_invoices
)
SELECT visual, member, picked_vendor, count(*) AS overall_count,
       nullif(count(*) FILTER (vendor_name = picked_vendor), 0) AS picked_count,
       (sum(total_amount) FILTER (vendor_name = picked_vendor))::DECIMAL(28, 2) AS picked_spend
FROM members, picked GROUP BY ALL
