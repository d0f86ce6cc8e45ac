-- Each line of the clinic directory, and its name and code.
WITH directory AS (
    SELECT regexp_replace(term, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS line,
        regexp_extract(line, '^([^(]*?)[[:space:]]*(\([^)]*\))', ['clinic', 'code']) AS parts
    FROM concept_terms
    WHERE concept = 'clinic_directory'
)
SELECT 'line' AS kind, line AS term FROM directory
UNION ALL SELECT 'name', parts.clinic FROM directory WHERE parts.code <> ''
UNION ALL SELECT 'code', parts.code FROM directory WHERE parts.code <> ''
