-- uses: conformed_headers
WITH days AS (
    SELECT unnest(generate_series(min(invoice_date), max(invoice_date), INTERVAL 1 DAY))::DATE AS date_key
    FROM conformed_headers
)
SELECT date_key, year(date_key)::INTEGER AS year, quarter(date_key)::INTEGER AS quarter,
       month(date_key)::INTEGER AS month_number, monthname(date_key) AS month_name,
       week(date_key)::INTEGER AS week_of_year, day(date_key)::INTEGER AS day_of_month,
       dayname(date_key) AS day_name,
       concat('Q', quarter(date_key), ' ', year(date_key)) AS quarter_label,
       concat(strftime(date_key, '%b'), ' ', year(date_key)) AS month_label
FROM days
