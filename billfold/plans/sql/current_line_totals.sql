-- uses: current_lines
SELECT invoice_number, count(*) AS line_count, sum(line_total)::DECIMAL(28, 2) AS line_sum
FROM current_lines GROUP BY ALL
