-- One row per event row and concept whose every tested column it passes.
-- uses: event_rows, term_matches
WITH needed AS (
    SELECT concept, source_table, count(DISTINCT tested_column) AS n_columns FROM concept_terms GROUP BY ALL
), passed AS (
    SELECT row_id, concept, source_table, count(DISTINCT tested_column) AS n_columns FROM term_matches GROUP BY ALL
)
SELECT concept, event_rows.*
FROM passed JOIN needed USING (concept, source_table, n_columns) JOIN event_rows USING (row_id)
