-- uses: document_streams, white_space
WITH shown AS (
    SELECT file_name, blanks,
           regexp_extract_all(stream, '\(([^\n]+?)\)[\x09-\x0D\x1C-\x20\x85\xA0]*Tj', 1) AS strings
    FROM document_streams, white_space
)
SELECT file_name, generate_subscripts(strings, 1)::INTEGER AS line_no,
       trim(replace(replace(replace(unnest(strings), '\\', '\'), '\(', '('), '\)', ')'), blanks) AS line
FROM shown
