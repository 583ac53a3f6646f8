-- DuckDB's levenshtein counts bytes, so one edit is spelt out here over code points.
WITH known AS (
    SELECT DISTINCT vendor_name AS known_name, lower(vendor_name) AS b FROM invoice_metadata
), strange AS (
    SELECT vendor_name, lower(vendor_name) AS a, count(*) AS headers FROM extracted_invoices
    WHERE vendor_name <> '' AND vendor_name NOT IN (SELECT known_name FROM known)
    GROUP BY ALL
), near AS (
    SELECT vendor_name, known_name, (a <> b)::INTEGER AS distance
    FROM strange, known
    WHERE abs(length(a) - length(b)) <= 1 AND list_bool_or(list_transform(
        range(0, length(a) + 1),
        lambda i: left(a, i) = left(b, i) AND (substr(a, i + 2) IN (substr(b, i + 1), substr(b, i + 2))
                                               OR substr(a, i + 1) = substr(b, i + 2))))
    QUALIFY row_number() OVER (PARTITION BY vendor_name ORDER BY a <> b, known_name) = 1
)
SELECT vendor_name, headers, known_name, distance FROM strange LEFT JOIN near USING (vendor_name)
