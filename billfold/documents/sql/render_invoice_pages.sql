-- uses: render_invoice_text
WITH shown AS (
    SELECT invoice_number, line_no,
           concat('1 0 0 1 50 ', 764 - 14 * line_no, ' Tm', chr(10), '(',
                  regexp_replace(regexp_replace(line, '([\\()])', '\\\1', 'g'),
                                 '[^\x{00}-\x{FF}]', '?', 'g'),
                  ') Tj', chr(10)) AS operators
    FROM render_invoice_text
)
SELECT invoice_number || '.pdf' AS file_name,
       concat('BT', chr(10), '/F1 10 Tf', chr(10),
              string_agg(operators, '' ORDER BY line_no) FILTER (line_no <= 51), 'ET') AS page,
       length(page) AS page_bytes,
       least(count(*), 51)::INTEGER AS shown_lines,
       greatest(count(*) - 51, 0)::INTEGER AS dropped_lines
FROM shown GROUP BY invoice_number
