-- The diabetes study's table on a full grid of periods, in its current and its legacy form.
-- uses: classified_periods, cohort_members
WITH members AS (
    SELECT empi FROM cohort_members WHERE cohort = 'diabetes_study'
), evidence AS (
    SELECT * FROM classified_periods WHERE legacy OR empi IN (SELECT empi FROM members)
), grid AS (
    SELECT legacy, empi, unnest(range(1, 11))::INTEGER AS period FROM (SELECT DISTINCT legacy, empi FROM evidence)
), ids AS (
    SELECT empi, min(subject_id) AS subject_id FROM crosswalk JOIN members USING (empi) GROUP BY empi
)
SELECT legacy, empi, subject_id, period, hba1c_max, hba1c_mean, hba1c_std, hba1c_count, hba1c_flg,
    t1drx_count, t2drx_count, t1drxdt_min, t2drxdt_min, rxout,
    t1ddx_count, t2ddx_count, physcndia_sum, physcn_flg, t1ddxdt_min, t2ddxdt_min, dxout, t2dcase, suspicious_unknown,
    if(period <= 10, max(t2dcase) OVER (PARTITION BY legacy, empi ORDER BY period), NULL) AS rt2dcase
FROM evidence LEFT JOIN ids USING (empi) FULL JOIN grid USING (legacy, empi, period)
