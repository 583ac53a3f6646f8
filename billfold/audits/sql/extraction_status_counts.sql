SELECT extraction_status, count(*) AS documents, count(*) - count(total) AS missing_totals
FROM extracted_invoices GROUP BY ALL
