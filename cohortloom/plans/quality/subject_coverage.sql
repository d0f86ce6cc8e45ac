-- Each subject's rows in every extract.
-- uses: subject_rows
SELECT empi,
    count(*) FILTER (source_table = 'crosswalk') AS n_crosswalk,
    count(*) FILTER (source_table = 'contacts') AS n_contacts,
    count(*) FILTER (source_table = 'demographics') AS n_demographics,
    count(*) FILTER (source_table = 'encounters') AS n_encounters,
    count(*) FILTER (source_table = 'vitals') AS n_vitals,
    count(*) FILTER (source_table = 'labs') AS n_labs,
    count(*) FILTER (source_table = 'medications') AS n_medications,
    count(*) FILTER (source_table = 'diagnoses') AS n_diagnoses,
    n_crosswalk = 0 AS orphan
FROM subject_rows
GROUP BY empi
