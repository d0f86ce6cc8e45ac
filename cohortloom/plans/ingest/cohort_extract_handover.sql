-- The diabetes study's lines of every listed extract, lined up with one header per extract.
-- uses: cohort_members
WITH stripped AS (
    SELECT file_path, line_no, regexp_replace(line_text, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS line,
        string_split(line, '|') AS fields
    FROM extract_lines
), accepted AS (
    SELECT split_part(listed.file_path, '/', -1)[10:] AS extract_name, opening.file_path, opening.fields AS names
    FROM stripped AS listed JOIN stripped AS opening ON opening.file_path = listed.line AND opening.line_no = 1
    WHERE regexp_full_match(listed.file_path, 'manifests/(.*/)?filelist_[^/]*')
        AND list_contains(names, 'EMPI') AND list_unique(names) = len(names)
), firsts AS (
    SELECT extract_name, arg_min(names, file_path) AS first_names, list_distinct(flatten(list(names))) AS all_names
    FROM accepted
    GROUP BY extract_name
), headers AS (
    SELECT extract_name,
        first_names || list_sort([name FOR name IN all_names IF NOT list_contains(first_names, name)]) AS wanted
    FROM firsts
)
SELECT extract_name, fields[list_position(names, 'EMPI')] AS empi, array_to_string(wanted, '|') AS header,
    array_to_string([coalesce(fields[list_position(names, name)], '') FOR name IN wanted], '|') AS record
FROM accepted JOIN headers USING (extract_name) JOIN stripped USING (file_path)
WHERE len(fields) = len(names) AND fields[list_position(names, 'EMPI')] IN (
    SELECT empi FROM cohort_members WHERE cohort = 'diabetes_study' AND empi <> 'EMPI'
)
