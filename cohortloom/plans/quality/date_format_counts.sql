-- The formats found in each date column.
WITH fields(source_table, date_column, field) AS (
    SELECT 'encounters', 'admit_date', admit_date FROM encounters
    UNION ALL SELECT 'vitals', 'chart_date', chart_date FROM vitals
    UNION ALL SELECT 'labs', 'seq_date_time', seq_date_time FROM labs
    UNION ALL SELECT 'medications', 'medication_date', medication_date FROM medications
    UNION ALL SELECT 'diagnoses', 'diagnosis_date', diagnosis_date FROM diagnoses
    UNION ALL SELECT 'demographics', 'date_of_birth', date_of_birth FROM demographics
    UNION ALL SELECT 'demographics', 'date_of_death', date_of_death FROM demographics
), stripped AS (
    SELECT *, regexp_replace(coalesce(field, ''), '^[[:space:]]+|[[:space:]]+$', '', 'g') AS written FROM fields
), timed AS (
    SELECT source_table, date_column, written,
        CASE
            WHEN regexp_full_match(written, '\d\d?/\d\d?/\d{4}') THEN 1
            WHEN regexp_full_match(written, '\d\d?/\d\d?/\d{4} ([01]?\d|2[0-3]):\d\d') THEN 2
            WHEN regexp_full_match(written, '\d\d?/\d\d?/\d{4} ([01]?\d|2[0-3]):\d\d:\d\d') THEN 3
            WHEN regexp_full_match(written, '\d\d?/\d\d?/\d{4} (0?[1-9]|1[0-2]):\d\d:\d\d [AP]M') THEN 4
            WHEN regexp_full_match(written, '\d{4}-\d\d-\d\d') THEN 5
            WHEN regexp_full_match(written, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d') THEN 6
            WHEN regexp_full_match(written, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d') THEN 7
            WHEN regexp_full_match(written, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d') THEN 8
            WHEN regexp_full_match(written, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d\.\d{3}') THEN 9
            WHEN regexp_full_match(written, '\d\d?/\d{4}') THEN 10
        END AS shape_no,
        CASE WHEN shape_no IS NOT NULL AND NOT contains(written, '0000') THEN try_strptime(written, [
            '%m/%d/%Y', '%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S', '%m/%d/%Y %I:%M:%S %p', '%Y-%m-%d', '%Y-%m-%d %H:%M',
            '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d %H:%M:%S.%g', '%m/%Y'
        ]) END AS read_as
    FROM stripped
)
SELECT source_table, date_column,
    CASE WHEN read_as IS NOT NULL THEN shape_no WHEN written = '' THEN 0 ELSE -1 END AS format_no,
    count(*) AS n_rows, min(read_as) AS first_time, max(read_as) AS last_time
FROM timed
GROUP BY ALL
