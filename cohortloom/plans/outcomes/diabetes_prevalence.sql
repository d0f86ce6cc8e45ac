-- The cumulative share of cases per period, by gender and overall.
-- uses: diabetes_period_status
WITH genders AS (
    SELECT empi, first(gender ORDER BY delivered_at DESC, gender DESC NULLS LAST) AS gender
    FROM demographics GROUP BY empi
), observed AS (
    SELECT empi, later::INTEGER AS period, bool_or(t2dcase = 2) AS is_case
    FROM (SELECT empi, t2dcase, unnest(range(period, 11)) AS later FROM diabetes_period_status)
    GROUP BY empi, later
)
SELECT period, grouping(gender) = 1 AS is_total, gender, count(*) AS n_subjects, count(*) FILTER (is_case) AS n_cases,
    n_cases / n_subjects AS prevalence
FROM observed LEFT JOIN genders USING (empi)
GROUP BY GROUPING SETS ((period, gender), (period))
