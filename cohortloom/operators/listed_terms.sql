-- The distinct stripped, non-blank terms.
SELECT DISTINCT * FROM (
    SELECT * REPLACE (regexp_replace(term, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS term) FROM concept_terms
)
WHERE term <> ''
