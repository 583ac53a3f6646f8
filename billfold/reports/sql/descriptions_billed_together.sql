WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY description) AS baskets
    FROM (
        SELECT DISTINCT invoice_number, description FROM extracted_line_items
        WHERE invoice_number <> '' AND description <> ''
    )
)
SELECT a.description AS description_a, b.description AS description_b, count(*) AS baskets_both,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT invoice_number) FROM contents)
           / (a.baskets * b.baskets) AS lift
FROM contents a
JOIN contents b ON a.invoice_number = b.invoice_number AND a.description < b.description
GROUP BY a.description, b.description, a.baskets, b.baskets
HAVING count(*) >= 3
