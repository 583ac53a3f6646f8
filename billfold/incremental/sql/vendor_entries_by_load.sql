-- The growing vendor dimension after each yearly load, without its ids.
WITH loads AS (
    SELECT *, year(timezone('UTC', extracted_at))::INTEGER AS year FROM extracted_invoices
)
SELECT load_year, vendor_name, vendor_address, min(year) AS first_year
FROM loads JOIN (SELECT DISTINCT year AS load_year FROM loads) ON year <= load_year
WHERE vendor_name IS NOT NULL
GROUP BY ALL
