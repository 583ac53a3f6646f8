-- uses: priced_drafts, draft_items
WITH item_lines AS (
    SELECT invoice_number,
           list(concat(description, ' | Qty: ', quantity, ' | Unit Price: ', unit_price,
                       ' | Total: ', line_total) ORDER BY position) AS items
    FROM draft_items GROUP BY ALL
), texts AS (
    SELECT invoice_number,
           ['INVOICE', '', concat('Invoice Number: ', invoice_number),
            concat('Invoice Date: ', invoice_date), concat('Currency: ', currency), '',
            concat('Vendor: ', vendor.name), concat('Vendor Address: ', vendor.address), '',
            concat('Customer: ', customer.name), concat('Customer Address: ', customer.address), '',
            '--- Line Items ---']
           || coalesce(items, [])
           || ['', concat('Subtotal: ', subtotal),
               concat('Tax Rate: ', trunc(tax_rate::VARCHAR::DECIMAL(30, 18) * 100)::BIGINT, '%'),
               concat('Tax Amount: ', tax_amount),
               concat('Total Amount: ', if(has_issue, 'MISSING', total::VARCHAR))] AS text
    FROM priced_drafts LEFT JOIN item_lines USING (invoice_number)
)
SELECT invoice_number, generate_subscripts(text, 1)::INTEGER AS line_no, unnest(text) AS line
FROM texts
