-- uses: current_headers, current_line_totals
WITH amounts AS (
    SELECT *, coalesce(subtotal, line_sum)::DECIMAL(28, 2) AS net,
           coalesce(tax_amount, round(net * tax_rate_pct * 0.01, 2))::DECIMAL(28, 2) AS tax
    FROM current_headers LEFT JOIN current_line_totals USING (invoice_number)
    WHERE total_amount IS NULL
)
SELECT invoice_number, net AS net_amount,
       CASE WHEN subtotal IS NOT NULL THEN 'header' WHEN net IS NOT NULL THEN 'lines' END AS net_source,
       tax AS tax_amount,
       CASE WHEN a.tax_amount IS NOT NULL THEN 'header' WHEN tax IS NOT NULL THEN 'rate' END
           AS tax_source,
       (net + tax)::DECIMAL(28, 2) AS recovered_total
FROM amounts a
