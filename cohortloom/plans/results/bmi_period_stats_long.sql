-- BMI statistics, one a row.
-- uses: bmi_period_stats
SELECT empi, period, 'Period_' || period AS period_name, unnest(['Mean', 'SD', 'Min', 'Max', 'Nobs']) AS attr,
    unnest([mean, sd, low, high, nobs]) AS stat_value
FROM bmi_period_stats
