WITH declared AS (
    SELECT 'extracted_invoices' AS table_name, column_name, row_number() OVER () AS ordinal
    FROM (DESCRIBE extracted_invoices)
    UNION ALL
    SELECT 'extracted_line_items', column_name, row_number() OVER () FROM (DESCRIBE extracted_line_items)
    UNION ALL
    SELECT 'invoice_metadata', column_name, row_number() OVER () FROM (DESCRIBE invoice_metadata)
), cells AS (
    SELECT 'extracted_invoices' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM extracted_invoices)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'extracted_line_items', * FROM (SELECT COLUMNS(*)::VARCHAR FROM extracted_line_items)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'invoice_metadata', * FROM (SELECT COLUMNS(*)::VARCHAR FROM invoice_metadata)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, ordinal::INTEGER AS ordinal, count(cells.column_name) AS row_count,
       count(cells.column_name) - count(cell) AS null_count, count(*) FILTER (cell = '') AS empty_count,
       count(DISTINCT if(cell = '-0.0', '0.0', cell)) AS distinct_count
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
