-- uses: silver_line_items
WITH ranked AS (
    SELECT *, count(*) OVER (PARTITION BY description) AS priced_lines,
           row_number() OVER (PARTITION BY description ORDER BY unit_price) AS position
    FROM (SELECT DISTINCT * FROM silver_line_items WHERE description <> '' AND unit_price > 0)
), medians AS (
    SELECT description, unit_price AS median_price FROM ranked
    WHERE priced_lines >= 10 AND position = (priced_lines + 1) // 2
)
SELECT line_number, processed_at AS extracted_at, invoice_number, description, unit_price,
       median_price, priced_lines, if(unit_price > median_price, 'high', 'low') AS direction
FROM ranked JOIN medians USING (description)
WHERE unit_price > 5 * median_price::DECIMAL(28, 2) OR 5 * unit_price::DECIMAL(28, 2) < median_price
