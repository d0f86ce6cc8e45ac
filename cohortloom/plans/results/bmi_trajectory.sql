-- BMI statistics of eleven periods side by side.
-- uses: bmi_period_stats
PIVOT (SELECT * REPLACE ('period_' || period AS period) FROM bmi_period_stats)
ON period IN ('period_1', 'period_10', 'period_11', 'period_2', 'period_3', 'period_4', 'period_5', 'period_6',
    'period_7', 'period_8', 'period_9')
USING max(high) AS "max", max(mean) AS mean, max(low) AS "min", max(nobs) AS nobs, max(sd) AS sd
GROUP BY empi
