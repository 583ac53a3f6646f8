-- uses: current_headers
-- The rows of invoice_anomaly_scores, without the learned columns.
SELECT invoice_number, vendor_name, customer_name, invoice_date, currency, total_amount
FROM current_headers
