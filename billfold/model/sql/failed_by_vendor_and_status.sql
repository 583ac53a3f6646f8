-- uses: star_invoices
SELECT vendor_name, s.extraction_status,
       nullif(count(*) FILTER (i.extraction_status = s.extraction_status), 0) AS invoice_count,
       nullif(count(*) FILTER (is_extraction_failed), 0) AS failed_extractions
FROM star_invoices i, (SELECT DISTINCT extraction_status FROM star_invoices) s
GROUP BY vendor_name, s.extraction_status
HAVING coalesce(invoice_count, failed_extractions) IS NOT NULL
