-- Extracted headers, row for row, with typed dates and money.
WITH split_dates AS (
    SELECT *, regexp_extract(
        invoice_date,
        '(?s)^[\x00-\x20]*(\d{4})(?:-(\d{1,2})(?:-(\d{1,2})(?:[ T].*)?)?)?[\x00-\x20]*$',
        ['y', 'm', 'd']) AS part
    FROM extracted_invoices
)
SELECT file_name, invoice_number,
       TRY_CAST(nullif(part.y, '0000') || '-' || coalesce(nullif(part.m, ''), '1')
                || '-' || coalesce(nullif(part.d, ''), '1') AS DATE) AS invoice_date,
       coalesce(currency, 'USD') AS currency,
       vendor_name, vendor_address, customer_name, customer_address, tax_rate_pct,
       TRY_CAST(subtotal::VARCHAR AS DECIMAL(18, 2)) AS subtotal,
       TRY_CAST(tax_amount::VARCHAR AS DECIMAL(18, 2)) AS tax_amount,
       TRY_CAST(total::VARCHAR AS DECIMAL(18, 2)) AS total_amount,
       extraction_status, extraction_confidence, extracted_at,
       total IS NULL AS is_total_missing,
       extraction_status = 'FAILED' AS is_extraction_failed,
       total IS NULL OR extraction_status = 'FAILED' AS has_issues
FROM split_dates
