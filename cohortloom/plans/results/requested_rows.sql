-- Raw BMI, HbA1c and glucose rows of 2018 for the requested subjects, in the current and the legacy range.
-- uses: measurements, cohort_members
WITH wanted AS (
    SELECT unnest(['bmi', 'hba1c', 'glucose']) AS concept, empi, subject_id, legacy
    FROM (SELECT *, unnest([false, true]) AS legacy FROM crosswalk)
    WHERE empi IN (SELECT empi FROM cohort_members WHERE cohort = 'data_request')
), in_range AS (
    SELECT *, unnest(if(event_time <= TIMESTAMP '2018-12-31', [false, true], [false])) AS legacy
    FROM measurements WHERE year(event_time) = 2018
)
SELECT legacy, concept AS measure, empi, subject_id, event_time AS measured_at, concept_name, code_type, group_id,
    test_id, test_description, test_status, abnormal_flag, specimen_type, correction_flag, clinic, result_value,
    coalesce(units, reference_units) AS units, result_text, reference_range, encounter_number, inpatient_outpatient,
    data_source
FROM wanted LEFT JOIN in_range USING (legacy, concept, empi)
