SELECT invoice_number, line_number, description,
       TRY_CAST(l.quantity::VARCHAR AS DECIMAL(18, 2)) AS quantity,
       TRY_CAST(l.unit_price::VARCHAR AS DECIMAL(18, 2)) AS unit_price,
       TRY_CAST(l.line_total::VARCHAR AS DECIMAL(18, 2)) AS line_total,
       coalesce(abs(l.quantity * l.unit_price - l.line_total) > 0.01::DOUBLE, false)
           AS has_calculation_mismatch,
       extracted_at AS processed_at
FROM extracted_line_items l
