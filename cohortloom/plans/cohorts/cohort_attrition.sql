-- The subjects left after each inclusion criterion.
-- uses: visit_cohorts, measurements, concept_rows
WITH step_1 AS (SELECT DISTINCT empi FROM crosswalk),
step_2 AS (SELECT empi FROM step_1 INTERSECT SELECT empi FROM visit_cohorts WHERE min_visits = 1),
step_3 AS (SELECT empi FROM step_2 INTERSECT SELECT empi FROM visit_cohorts WHERE min_visits = 2),
step_4 AS (
    SELECT empi FROM step_3 INTERSECT
    SELECT empi FROM measurements WHERE concept = 'hba1c' AND amount IS NOT NULL AND year(event_time) >= 2000
),
step_5 AS (SELECT empi FROM step_4 EXCEPT SELECT empi FROM concept_rows WHERE concept = 't1_diagnosis'),
sizes AS (
    SELECT 1 AS step_no, count(*) AS n_subjects FROM step_1
    UNION ALL SELECT 2, count(*) FROM step_2
    UNION ALL SELECT 3, count(*) FROM step_3
    UNION ALL SELECT 4, count(*) FROM step_4
    UNION ALL SELECT 5, count(*) FROM step_5
)
SELECT *, coalesce(lag(n_subjects) OVER (ORDER BY step_no) - n_subjects, 0) AS n_excluded FROM sizes
