-- The periods and subjects that each rule classifies.
-- uses: diabetes_period_status
WITH numbered AS (
    SELECT empi, t2dcase,
        CASE WHEN t2dcase = 1 THEN 5 WHEN t2ddx_count = 0 THEN 4 WHEN t1drx_count = 0 THEN 3
            WHEN t2drx_count = 0 THEN 2 ELSE 1 END AS rule_no
    FROM diabetes_period_status
    WHERE t2dcase IN (1, 2)
), counted AS (
    SELECT *, count(DISTINCT rule_no) OVER (PARTITION BY empi, t2dcase) AS n_rules FROM numbered
), rules(rule_no, t2dcase) AS (
    VALUES (1, 2::DOUBLE), (2, 2), (3, 2), (4, 2), (5, 1)
)
SELECT rule_no, t2dcase, count(empi) AS n_periods, count(DISTINCT empi) AS n_subjects,
    count(DISTINCT empi) FILTER (n_rules = 1) AS n_by_this_rule_only
FROM rules LEFT JOIN counted USING (rule_no, t2dcase)
GROUP BY rule_no, t2dcase
