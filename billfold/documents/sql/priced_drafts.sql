-- uses: draft_items
SELECT d.*,
       coalesce(i.item_count, 0)::INTEGER AS num_line_items,
       coalesce(i.item_sum, 0)::DECIMAL(20, 2) AS subtotal,
       round(subtotal * tax_rate::VARCHAR::DECIMAL(18, 16), 2) AS tax_amount,
       CASE WHEN NOT has_issue THEN subtotal + tax_amount END AS total
FROM invoice_drafts d
LEFT JOIN (
    SELECT invoice_number, count(*) AS item_count, sum(line_total) AS item_sum
    FROM draft_items GROUP BY ALL
) i USING (invoice_number)
