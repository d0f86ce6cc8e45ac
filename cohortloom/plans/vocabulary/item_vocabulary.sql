-- The distinct items of each loaded extract.
SELECT 'vitals' AS source_table, concept_name AS item FROM vitals
UNION SELECT 'labs', group_id FROM labs
UNION SELECT 'medications', medication FROM medications
UNION SELECT 'diagnoses', diagnosis_name FROM diagnoses
