-- uses: star_invoices, conformed_headers
WITH classed AS (
    SELECT vendor_name, coalesce(total_amount, 0) AS amount,
           CASE WHEN coalesce(invoice_number, '') = '' THEN 'unnumbered'
                WHEN row_number() OVER (PARTITION BY invoice_number
                                        ORDER BY extracted_at DESC, file_name DESC) = 1 THEN 'current'
                ELSE 'superseded' END AS kind
    FROM conformed_headers
    UNION ALL SELECT vendor_name, coalesce(total_amount, 0), 'reported' FROM star_invoices
)
SELECT vendor_name,
       sum(if(kind = 'reported', amount, 0))::DECIMAL(28, 2) AS reported_spend,
       sum(if(kind = 'reported', amount, -amount))::DECIMAL(28, 2) AS multiplied_spend,
       sum(if(kind = 'unnumbered', amount, 0))::DECIMAL(28, 2) AS unnumbered_spend,
       sum(if(kind = 'superseded', amount, 0))::DECIMAL(28, 2) AS superseded_spend,
       sum(if(kind = 'current', amount, 0))::DECIMAL(28, 2) AS current_spend
FROM classed GROUP BY ALL
