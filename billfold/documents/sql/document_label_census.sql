-- uses: labelled_lines
WITH per_file AS (
    SELECT label, is_known, file_name, count(*) AS lines, count(*) FILTER (stated = '') AS empty
    FROM labelled_lines WHERE NOT contains(line, '|') GROUP BY ALL
)
SELECT label, is_known, sum(lines)::BIGINT AS line_count, sum(empty)::BIGINT AS empty_values,
       count(*) AS documents, count(*) FILTER (lines > 1) AS repeating_documents,
       min(file_name) AS example_file
FROM per_file GROUP BY ALL
