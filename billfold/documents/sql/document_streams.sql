-- The first content stream of every invoice file, read as Latin-1.
SELECT file_name,
       regexp_extract(
           coalesce(array_to_string(list_transform(regexp_extract_all(hex(content), '..'),
                                                   lambda pair: chr(('0x' || pair)::INTEGER)), ''), ''),
           '(?s)stream\n(.+?)\nendstream', 1) AS stream
FROM invoice_files
WHERE suffix(file_name, '.pdf') AND NOT contains(file_name, '/')
