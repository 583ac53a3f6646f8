-- uses: current_headers, current_lines
-- The lines that tax is allocated to, without their shares.
SELECT invoice_number, line_number, description, line_total, tax_amount
FROM current_lines JOIN current_headers USING (invoice_number)
