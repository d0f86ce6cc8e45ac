-- The cardiometabolic study's table.
-- uses: obesity_flags, kidney_stages, lab_extremes, medication_profile, cohort_members
SELECT * EXCLUDE (weight_max, bmi_max)
FROM (SELECT DISTINCT empi FROM demographics)
FULL JOIN obesity_flags USING (empi)
FULL JOIN kidney_stages USING (empi)
FULL JOIN lab_extremes USING (empi)
FULL JOIN medication_profile USING (empi)
WHERE empi IN (SELECT empi FROM cohort_members WHERE cohort = 'cardio_study')
