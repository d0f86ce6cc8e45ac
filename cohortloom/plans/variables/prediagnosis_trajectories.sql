-- Every clinical variable by periods before onset, or before the last record of those who stay free of diabetes.
-- uses: incident_prevalent_cases, last_clinical_record, variable_period_summary
WITH ends AS (
    SELECT empi, case_group, baseline_period,
        CASE
            WHEN case_group = 'incident' THEN first_case_period
            WHEN year(last_record_at) > 2002 THEN ceil((year(last_record_at) - 2000) / 2)
            WHEN last_record_at IS NOT NULL THEN 1
        END::INTEGER AS end_period
    FROM incident_prevalent_cases LEFT JOIN last_clinical_record USING (empi)
    WHERE case_group IN ('incident', 'noncase')
)
SELECT label, case_group, end_period - period AS periods_before, count(*) AS n_subjects,
    avg(summary.mean) AS mean, stddev_samp(summary.mean) AS sd, median(summary.mean) AS median
FROM variable_period_summary AS summary JOIN ends USING (empi)
WHERE summary.mean IS NOT NULL AND period BETWEEN baseline_period AND end_period
GROUP BY ALL
