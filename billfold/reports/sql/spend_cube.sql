-- uses: star_invoices
SELECT grouping(vendor_name) = 0 AS by_vendor, grouping(currency) = 0 AS by_currency,
       ['month', 'quarter', 'year', 'all'][1 + bit_count(grouping(year, quarter, month_number))]
           AS date_level,
       vendor_name, currency, year, quarter, month_number, count(*) AS invoice_count,
       sum(total_amount)::DECIMAL(28, 2) AS total_spend, sum(tax_amount)::DECIMAL(28, 2) AS total_tax,
       avg(total_amount)::DOUBLE AS avg_invoice_amount
FROM star_invoices
GROUP BY CUBE (vendor_name, currency), ROLLUP (year, quarter, month_number)
HAVING count(*) > 0
