-- The rows of all five event tables, each with a number, its item, time, day and period.
WITH stacked AS (
    SELECT 'encounters' AS source_table, admit_date AS date_field, * FROM encounters
    UNION ALL BY NAME
    SELECT 'vitals' AS source_table, chart_date AS date_field, concept_name AS item, * FROM vitals
    UNION ALL BY NAME
    SELECT 'labs' AS source_table, seq_date_time AS date_field, group_id AS item, * FROM labs
    UNION ALL BY NAME
    SELECT 'medications' AS source_table, medication_date AS date_field, medication AS item, * FROM medications
    UNION ALL BY NAME
    SELECT 'diagnoses' AS source_table, diagnosis_date AS date_field, diagnosis_name AS item, * FROM diagnoses
), timed AS (
    SELECT *,
        regexp_replace(date_field, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS written,
        CASE
            WHEN contains(written, '0000') THEN NULL
            WHEN regexp_full_match(written, '\d\d?/\d\d?/\d{4}( ([01]?\d|2[0-3]):\d\d(:\d\d)?)?')
                THEN try_strptime(written, ['%m/%d/%Y', '%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S'])
            WHEN regexp_full_match(written, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d)?')
                THEN try_strptime(replace(written, 'T', ' '), ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S'])
        END AS event_time
    FROM stacked
)
SELECT *,
    row_number() OVER () AS row_id,
    event_time::DATE AS event_day,
    CASE WHEN year(event_time) > 2002 THEN ceil((year(event_time) - 2000) / 2) ELSE 1 END::INTEGER AS period
FROM timed
