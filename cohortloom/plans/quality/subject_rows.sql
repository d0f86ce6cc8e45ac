-- The subject of every row of the eight extracts.
SELECT 'crosswalk' AS source_table, empi FROM crosswalk
UNION ALL SELECT 'contacts', empi FROM contacts
UNION ALL SELECT 'demographics', empi FROM demographics
UNION ALL SELECT 'encounters', empi FROM encounters
UNION ALL SELECT 'vitals', empi FROM vitals
UNION ALL SELECT 'labs', empi FROM labs
UNION ALL SELECT 'medications', empi FROM medications
UNION ALL SELECT 'diagnoses', empi FROM diagnoses
