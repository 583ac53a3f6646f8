-- uses: silver_line_items
-- The rows of learn_spend_categories, without the learned columns.
SELECT description, count(*) AS line_item_count,
       sum(line_total)::DECIMAL(28, 2) AS total_line_item_spend
FROM silver_line_items GROUP BY ALL
