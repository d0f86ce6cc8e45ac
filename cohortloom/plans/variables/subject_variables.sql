-- One birth, death, last record and answer of each kind per subject.
-- uses: variable_file_catalog
WITH kept AS (
    SELECT empi, folder || '/' || label AS kind, dt_yr, dt_diff, resultval,
        {'year': dt_yr, 'diff': dt_diff, 'value': resultval} AS record
    FROM variable_rows JOIN variable_file_catalog USING (file_path)
    WHERE folder <> 'clinical'
), chosen AS (
    SELECT empi,
        first(record ORDER BY dt_yr, dt_diff) FILTER (kind = 'demographic/Dob' AND dt_yr IS NOT NULL) AS birth,
        first(record ORDER BY dt_yr, dt_diff) FILTER (kind = 'demographic/Dod' AND dt_yr IS NOT NULL) AS death,
        first(record ORDER BY dt_yr DESC, dt_diff DESC NULLS LAST)
            FILTER (kind = 'last_records/LastClinical' AND dt_yr IS NOT NULL) AS latest,
        first(record ORDER BY abs(dt_diff), dt_yr, dt_diff, resultval)
            FILTER (kind = 'survey/Exercise' AND resultval IS NOT NULL AND dt_diff IS NOT NULL) AS exercise,
        first(record ORDER BY abs(dt_diff), dt_yr, dt_diff, resultval)
            FILTER (kind = 'survey/Sleep' AND resultval IS NOT NULL AND dt_diff IS NOT NULL) AS sleep
    FROM kept
    GROUP BY empi
)
SELECT empi, birth.year AS birth_year, birth.diff AS birth_diff, death.year AS death_year, death.diff AS death_diff,
    latest.year AS last_record_year, latest.diff AS last_record_diff,
    exercise.year AS exercise_year, exercise.diff AS exercise_diff, exercise.value AS exercise_value,
    sleep.year AS sleep_year, sleep.diff AS sleep_diff, sleep.value AS sleep_value
FROM chosen
