-- The status of each period in a column of its own, as found and as carried forward.
-- uses: diabetes_period_status
SELECT empi,
    max(t2dcase) FILTER (period = 1) AS period_1, max(t2dcase) FILTER (period = 2) AS period_2,
    max(t2dcase) FILTER (period = 3) AS period_3, max(t2dcase) FILTER (period = 4) AS period_4,
    max(t2dcase) FILTER (period = 5) AS period_5, max(t2dcase) FILTER (period = 6) AS period_6,
    max(t2dcase) FILTER (period = 7) AS period_7, max(t2dcase) FILTER (period = 8) AS period_8,
    max(t2dcase) FILTER (period = 9) AS period_9, max(t2dcase) FILTER (period = 10) AS period_10,
    max(t2dcase) FILTER (period <= 1) AS r_period_1, max(t2dcase) FILTER (period <= 2) AS r_period_2,
    max(t2dcase) FILTER (period <= 3) AS r_period_3, max(t2dcase) FILTER (period <= 4) AS r_period_4,
    max(t2dcase) FILTER (period <= 5) AS r_period_5, max(t2dcase) FILTER (period <= 6) AS r_period_6,
    max(t2dcase) FILTER (period <= 7) AS r_period_7, max(t2dcase) FILTER (period <= 8) AS r_period_8,
    max(t2dcase) FILTER (period <= 9) AS r_period_9, max(t2dcase) FILTER (period <= 10) AS r_period_10
FROM diabetes_period_status
GROUP BY empi
