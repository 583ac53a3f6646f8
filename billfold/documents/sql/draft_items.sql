-- The billable items of each draft, in print order.
SELECT invoice_number, position, item.description, item.quantity,
       round(item.unit_price::VARCHAR::DECIMAL(28, 18), 2) AS unit_price,
       round(item.quantity * item.unit_price::VARCHAR::DECIMAL(28, 18), 2) AS line_total
FROM (
    SELECT invoice_number, unnest(line_items) AS item, generate_subscripts(line_items, 1) AS position
    FROM invoice_drafts
)
WHERE item.quantity IS NOT NULL AND isfinite(item.unit_price)
