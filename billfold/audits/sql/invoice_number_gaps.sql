WITH numbers AS (
    SELECT DISTINCT TRY_CAST(substr(invoice_number, 5) AS BIGINT) AS number
    FROM extracted_invoices WHERE regexp_full_match(invoice_number, 'INV-[0-9]{1,18}')
)
SELECT below + 1 AS first_missing, number - 1 AS last_missing, number - below - 1 AS missing_count
FROM (SELECT number, lag(number) OVER (ORDER BY number) AS below FROM numbers)
WHERE number - below > 1
