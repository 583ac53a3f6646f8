-- uses: spend_by_vendor
SELECT vendor_name, row_number() OVER largest_first AS vendor_rank, total_spend,
       (sum(total_spend) OVER largest_first)::DECIMAL(28, 2) AS cumulative_spend,
       (sum(total_spend) OVER largest_first)::DOUBLE / sum(total_spend) OVER () AS cumulative_share
FROM spend_by_vendor WHERE vendor_name IS NOT NULL AND total_spend > 0
WINDOW largest_first AS (ORDER BY total_spend DESC, vendor_name)
