-- uses: star_invoices, silver_line_items
WITH stated AS (
    SELECT invoice_number, list(DISTINCT date_key) AS dates, list(DISTINCT vendor_name) AS vendors,
           list(DISTINCT customer_name) AS customers, list(DISTINCT currency) AS currencies
    FROM star_invoices GROUP BY ALL
)
SELECT invoice_number, line_number, description, quantity, unit_price, line_total,
       if(len(dates) = 1, dates[1], NULL) AS date_key,
       if(len(vendors) = 1, vendors[1], NULL) AS vendor_name,
       if(len(customers) = 1, customers[1], NULL) AS customer_name,
       if(len(currencies) = 1, currencies[1], NULL) AS currency
FROM silver_line_items LEFT JOIN stated USING (invoice_number)
