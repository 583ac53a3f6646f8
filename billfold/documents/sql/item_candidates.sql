-- uses: extract_document_lines, labelled_lines, white_space
WITH candidates AS (
    SELECT l.*, blanks, list_transform(split(l.line, '|'), lambda piece: trim(piece, blanks)) AS pieces,
           (SELECT arg_max(n.stated, n.line_no) FROM labelled_lines n
            WHERE n.file_name = l.file_name AND n.label = 'Invoice Number' AND n.line_no < l.line_no
           ) AS invoice_number
    FROM white_space, extract_document_lines l
    ANTI JOIN (FROM labelled_lines WHERE is_known) USING (file_name, line_no)
    WHERE contains(l.line, '|') AND NOT prefix(l.line, '--- Line Items ---')
      AND l.line_no > (SELECT min(m.line_no) FROM extract_document_lines m
                       WHERE m.file_name = l.file_name AND prefix(m.line, '--- Line Items ---'))
), parsed AS (
    SELECT *, list_transform(
        [replace(pieces[2], 'Qty: ', ''),
         replace(replace(pieces[3], 'Unit Price: ', ''), ',', ''),
         replace(replace(pieces[4], 'Total: ', ''), ',', '')],
        lambda piece: CASE
            WHEN regexp_full_match(trim(piece, blanks), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN TRY_CAST(trim(piece, blanks) AS DOUBLE) END) AS numbers
    FROM candidates
)
SELECT file_name, line_no, invoice_number, line, pieces[1] AS description,
       numbers[1] AS quantity, numbers[2] AS unit_price, numbers[3] AS line_total,
       CASE WHEN len(pieces) < 4 THEN 'too_few_pieces'
            WHEN numbers[1] IS NULL THEN 'quantity'
            WHEN numbers[2] IS NULL THEN 'unit_price'
            WHEN numbers[3] IS NULL THEN 'line_total' END AS reason
FROM parsed
