-- uses: star_invoices
WITH pairs AS (
    SELECT customer_name, vendor_name, count(*) AS invoice_count,
           sum(total_amount)::DECIMAL(28, 2) AS total_spend
    FROM star_invoices
    WHERE customer_name IS NOT NULL AND vendor_name IS NOT NULL AND total_amount IS NOT NULL
    GROUP BY ALL
)
SELECT customer_name,
       (row_number() OVER (of_customer ORDER BY total_spend DESC, vendor_name))::INTEGER AS vendor_rank,
       vendor_name, invoice_count, total_spend,
       CASE WHEN sum(total_spend) OVER of_customer > 0
            THEN total_spend::DOUBLE / sum(total_spend) OVER of_customer END AS spend_share
FROM pairs
WINDOW of_customer AS (PARTITION BY customer_name)
QUALIFY vendor_rank <= 3
