-- uses: current_headers, resolve_vendor_identities
SELECT identity_name, identity_address, currency, count(DISTINCT h.vendor_name) AS vendor_names,
       count(*) AS invoice_count, sum(total_amount)::DECIMAL(28, 2) AS total_spend
FROM current_headers h
LEFT JOIN resolve_vendor_identities i
    ON i.vendor_name = h.vendor_name AND i.vendor_address IS NOT DISTINCT FROM h.vendor_address
GROUP BY ALL
