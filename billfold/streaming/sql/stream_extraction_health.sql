-- uses: conformed_headers
SELECT make_timestamp(epoch_us(extracted_at))::DATE - earlier::INTEGER AS span_start,
       count(*) AS headers, count(*) FILTER (extraction_status = 'PARTIAL') AS partial_count,
       count(*) FILTER (is_extraction_failed) AS failed_count,
       avg(has_issues::INTEGER) AS issue_rate, avg(extraction_confidence) AS avg_confidence
FROM conformed_headers, range(7) AS offsets (earlier)
GROUP BY ALL
