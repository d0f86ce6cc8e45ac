-- The rows and subjects that each concept matches.
-- uses: concept_rows
SELECT concept, source_table, count(row_id) AS n_rows, count(DISTINCT empi) AS n_subjects
FROM (SELECT DISTINCT concept, source_table FROM concept_terms) LEFT JOIN concept_rows USING (concept, source_table)
GROUP BY concept, source_table
