-- The rows and distinct values that each term hits.
-- uses: listed_terms, term_matches
SELECT concept, source_table, tested_column, term, count(DISTINCT row_id) AS n_rows, count(DISTINCT field) AS n_values
FROM listed_terms LEFT JOIN term_matches USING (concept, source_table, tested_column, term)
GROUP BY ALL
