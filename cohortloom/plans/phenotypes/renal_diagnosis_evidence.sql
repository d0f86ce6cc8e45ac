-- Renal-failure and end-stage diagnoses, counted by name and by code.
-- uses: concept_rows
SELECT empi, split_part(concept, '_', 1) AS disease,
    nullif(count(*) FILTER (concept IN ('renal_name', 'esrd_name')), 0) AS name_count,
    nullif(count(*) FILTER (concept IN ('renal_code', 'esrd_code')), 0) AS code_count
FROM concept_rows
WHERE concept IN ('renal_name', 'renal_code', 'esrd_name', 'esrd_code')
GROUP BY ALL
