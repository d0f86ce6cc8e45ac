-- The distinct items in the landed files that are named for their extract.
-- uses: split_lines
SELECT DISTINCT extract_name, item
FROM split_lines
WHERE kind = 'good' AND starts_with(file_path, 'landing/') AND contains(file_path, extract_name)
