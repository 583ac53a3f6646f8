-- uses: conformed_headers
SELECT DISTINCT *, (stated_amount - expected_amount)::DECIMAL(28, 2) AS difference
FROM (
    SELECT file_name, extracted_at, 'tax' AS check_name, invoice_number, tax_amount AS stated_amount,
           round(subtotal::DECIMAL(28, 2) * tax_rate_pct * 0.01, 2)::DECIMAL(28, 2) AS expected_amount
    FROM conformed_headers
    UNION ALL
    SELECT file_name, extracted_at, 'total', invoice_number, total_amount,
           (subtotal::DECIMAL(28, 2) + tax_amount)::DECIMAL(28, 2)
    FROM conformed_headers
)
WHERE abs(stated_amount - expected_amount) > 0.01
