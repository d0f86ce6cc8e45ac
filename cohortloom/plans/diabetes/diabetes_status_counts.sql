-- Statuses and reasons tallied by code and by period.
-- uses: diabetes_cohort
WITH codes AS (
    SELECT period, unnest(['t2dcase', 'suspicious_unknown', 'rt2dcase']) AS measure,
        unnest([t2dcase, suspicious_unknown, rt2dcase]) AS code
    FROM diabetes_cohort
)
SELECT measure, code, NULL::INTEGER AS period, count(*) AS n_rows
FROM codes WHERE code IS NOT NULL GROUP BY measure, code
UNION ALL
SELECT measure, NULL, period, count(code) FROM codes GROUP BY measure, period
