-- New cases per period among those seen before it, not yet cases, and seen in it or later.
-- uses: diabetes_period_status
WITH followed AS (
    SELECT empi, unnest(range(min(period) + 1, max(period) + 1))::INTEGER AS period,
        min(period) FILTER (t2dcase = 2) AS onset
    FROM diabetes_period_status
    GROUP BY empi
)
SELECT period, count(*) AS n_at_risk, count(*) FILTER (period = onset) AS n_new_cases,
    n_new_cases / n_at_risk AS incidence
FROM followed
WHERE onset IS NULL OR period <= onset
GROUP BY period
