-- The white space characters of Latin-1, as one string.
SELECT string_agg(chr(code), '') AS blanks
FROM unnest([9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160]) AS codes (code)
