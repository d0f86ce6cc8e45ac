-- Clinical variables side by side, with baseline year and the greatest diabetes status so far.
-- uses: variable_period_summary, baseline_year, diabetes_period_status
WITH means AS (
    SELECT empi, period,
        max(mean) FILTER (label = 'Gluc') AS gluc_mean, max(mean) FILTER (label = 'HbA1c') AS hba1c_mean,
        max(mean) FILTER (label = 'BMI') AS bmi_mean, max(mean) FILTER (label = 'HDL') AS hdl_mean,
        max(mean) FILTER (label = 'Trig') AS trig_mean, sum(nobs)::BIGINT AS nobs
    FROM variable_period_summary
    WHERE label IN ('Gluc', 'HbA1c', 'BMI', 'HDL', 'Trig')
    GROUP BY empi, period
)
SELECT means.*, dt_yr AS baseline_year, (
    SELECT max(t2dcase) FROM diabetes_period_status AS seen WHERE seen.empi = means.empi AND seen.period <= means.period
) AS status_so_far
FROM means LEFT JOIN baseline_year USING (empi)
