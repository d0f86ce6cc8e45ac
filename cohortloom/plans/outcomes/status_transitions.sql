-- How often one status follows another.
-- uses: diabetes_period_status
WITH steps AS (
    SELECT empi, t2dcase AS from_status, lead(t2dcase) OVER (PARTITION BY empi ORDER BY period) AS to_status
    FROM diabetes_period_status
)
SELECT from_status, to_status, count(*) AS n_transitions, count(DISTINCT empi) AS n_subjects,
    count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share
FROM steps
WHERE to_status IS NOT NULL
GROUP BY from_status, to_status
