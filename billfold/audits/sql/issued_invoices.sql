-- The issuer's records with typed dates and money.
SELECT * REPLACE (
    TRY_CAST(invoice_date AS DATE) AS invoice_date,
    TRY_CAST(subtotal::VARCHAR AS DECIMAL(18, 2)) AS subtotal,
    TRY_CAST(tax_amount::VARCHAR AS DECIMAL(18, 2)) AS tax_amount,
    TRY_CAST(total::VARCHAR AS DECIMAL(18, 2)) AS total)
FROM invoice_metadata
