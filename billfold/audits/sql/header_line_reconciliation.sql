-- uses: current_headers, current_line_totals
SELECT invoice_number,
       CASE WHEN h.invoice_number IS NULL THEN 'no_header'
            WHEN l.invoice_number IS NULL THEN 'no_lines'
            WHEN subtotal - line_sum IS NULL THEN 'not_comparable'
            WHEN abs(subtotal - line_sum) > 0.01 THEN 'differs' END AS finding,
       subtotal, coalesce(l.line_count, 0) AS line_count, line_sum,
       (subtotal - line_sum)::DECIMAL(28, 2) AS difference
FROM current_headers h FULL JOIN current_line_totals l USING (invoice_number)
WHERE finding IS NOT NULL
