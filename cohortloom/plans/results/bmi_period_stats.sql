-- Statistics of the rows named exactly BMI, per subject and period.
-- uses: event_rows
WITH charted AS (
    SELECT empi, period,
        CASE WHEN regexp_full_match(result_value, '[[:space:]]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[[:space:]]*')
            AND isfinite(TRY_CAST(result_value AS DOUBLE)) THEN TRY_CAST(result_value AS DOUBLE) END AS bmi
    FROM event_rows
    WHERE concept_name = 'BMI' AND year(event_time) >= 2000
)
SELECT empi, period,
    max(bmi) AS high, avg(bmi) AS mean, min(bmi) AS low, count(*)::DOUBLE AS nobs, stddev_samp(bmi) AS sd
FROM charted
GROUP BY empi, period
