-- uses: conformed_headers
SELECT date_trunc('month', invoice_date)::DATE AS month_start, currency,
       count(*) FILTER (in_time) AS closed_count,
       coalesce(sum(total_amount) FILTER (in_time), 0)::DECIMAL(28, 2) AS closed_spend,
       count(*) AS final_count, coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS final_spend,
       bool_or(invoice_date < DATE '2025-07-01' AND NOT in_time) AS is_restated
FROM (
    SELECT DISTINCT *, extracted_at < TIMESTAMPTZ '2025-07-01 00:00:00+00' AS in_time
    FROM conformed_headers WHERE invoice_date IS NOT NULL
)
GROUP BY ALL
