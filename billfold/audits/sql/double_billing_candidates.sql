-- uses: current_headers
WITH linked AS (
    SELECT *, lag(invoice_number) OVER same_bill AS previous_number,
           (invoice_date - lag(invoice_date) OVER same_bill)::INTEGER AS days_apart
    FROM current_headers
    WHERE vendor_name <> '' AND customer_name <> '' AND invoice_date IS NOT NULL AND total_amount > 0
    WINDOW same_bill AS (PARTITION BY vendor_name, customer_name, currency, total_amount
                         ORDER BY invoice_date, invoice_number)
)
SELECT invoice_number, previous_number,
       last_value(if(days_apart <= 14, NULL, invoice_number) IGNORE NULLS) OVER (
           PARTITION BY vendor_name, customer_name, currency, total_amount
           ORDER BY invoice_date, invoice_number) AS first_number,
       days_apart, vendor_name, customer_name, currency, total_amount
FROM linked
QUALIFY days_apart <= 14
