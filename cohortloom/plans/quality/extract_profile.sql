-- The rows and subjects of each extract.
-- uses: subject_rows
WITH extracts AS (
    SELECT unnest([
        'crosswalk', 'contacts', 'demographics', 'encounters', 'vitals', 'labs', 'medications', 'diagnoses'
    ]) AS source_table
)
SELECT source_table, count(empi) AS n_rows, count(DISTINCT empi) AS n_subjects,
    n_rows > n_subjects AS multiple_per_subject
FROM extracts LEFT JOIN subject_rows USING (source_table)
GROUP BY source_table
