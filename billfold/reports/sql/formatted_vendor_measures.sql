-- uses: star_invoices
WITH exact AS (
    SELECT vendor_name, (sum(total_amount) * 100)::HUGEINT AS spend, count(total_amount) AS priced,
           (sum(tax_amount) * 100)::HUGEINT AS tax, count(*) AS invoices,
           nullif(count(*) FILTER (has_issues), 0) AS issues,
           floor(2000 * sum(extraction_confidence::VARCHAR::DECIMAL(22, 18)))::HUGEINT AS confidence,
           max(invoice_date)::VARCHAR AS last_invoice_date
    FROM star_invoices GROUP BY ALL
), shown AS (
    SELECT *,
           list_transform(
               [spend, sign(spend) * ((2 * abs(spend) + priced) // (2 * nullif(priced, 0))), tax],
               lambda cents: format('{}${:,}.{:02d}', if(cents < 0, '-', ''),
                                    (abs(cents) // 100)::BIGINT, (abs(cents) % 100)::BIGINT)) AS dollars,
           list_transform(
               [(2000 * issues + invoices) // (2 * invoices), (confidence + invoices) // (2 * invoices)],
               lambda tenths: (tenths // 10) || '.' || (tenths % 10) || '%') AS percents
    FROM exact
)
SELECT vendor_name, dollars[1] AS total_spend, dollars[2] AS avg_invoice_amount,
       dollars[3] AS total_tax, percents[1] AS issue_rate, percents[2] AS avg_extraction_confidence,
       last_invoice_date
FROM shown
