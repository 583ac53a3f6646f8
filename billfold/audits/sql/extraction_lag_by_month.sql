-- uses: conformed_headers
WITH lags AS (
    SELECT DISTINCT file_name, extracted_at, date_trunc('month', invoice_date)::DATE AS month_start,
           (make_timestamp(epoch_us(extracted_at))::DATE - invoice_date)::INTEGER AS lag
    FROM conformed_headers WHERE invoice_date IS NOT NULL
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY month_start ORDER BY lag) AS reached,
           count(*) OVER (PARTITION BY month_start) AS whole
    FROM lags
)
SELECT month_start, count(*) AS headers, count(*) FILTER (lag > 30) AS late_headers,
       avg(lag) AS mean_lag, min(lag) FILTER (2 * reached >= whole) AS median_lag,
       min(lag) FILTER (100 * reached >= 95 * whole) AS p95_lag, max(lag) AS max_lag
FROM ranked GROUP BY ALL
