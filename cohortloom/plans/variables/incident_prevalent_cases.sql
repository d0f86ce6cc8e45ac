-- Cases relative to the glucose baseline.
-- uses: baseline_year, diabetes_period_status
SELECT empi, if(dt_yr > 2002, ceil((dt_yr - 2000) / 2), 1)::INTEGER AS baseline_period,
    min(period) FILTER (t2dcase = 2) AS first_case_period,
    CASE
        WHEN first_case_period <= baseline_period THEN 'prevalent'
        WHEN first_case_period > baseline_period THEN 'incident'
        WHEN bool_or(t2dcase = 1.5) THEN 'suspicious'
        ELSE 'noncase'
    END AS case_group
FROM baseline_year LEFT JOIN diabetes_period_status USING (empi)
GROUP BY empi, dt_yr
