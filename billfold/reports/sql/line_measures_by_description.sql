-- uses: silver_line_items, star_invoices
SELECT description, count(*) AS line_item_count,
       count(*) FILTER (has_calculation_mismatch) AS mismatched_lines,
       sum(line_total)::DECIMAL(28, 2) AS total_line_item_spend,
       avg(unit_price)::DOUBLE AS avg_unit_price,
       (SELECT sum(total_amount)::DECIMAL(28, 2) FROM star_invoices) AS total_spend
FROM silver_line_items GROUP BY description
