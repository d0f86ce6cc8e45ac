-- Diagnoses that pass any test of hypertension, and whether they pass all.
-- uses: event_rows, term_matches, concept_rows
SELECT empi, diagnosis_date, diagnosis_name, code_type, code,
    row_id IN (SELECT row_id FROM concept_rows WHERE concept = 'hypertension') AS passes_all
FROM event_rows
WHERE source_table = 'diagnoses' AND row_id IN (SELECT row_id FROM term_matches WHERE concept = 'hypertension')
