-- Statistics of every clinical variable per subject and period.
-- uses: clinical_variables
SELECT label, empi, period, avg(resultval) AS mean, stddev_samp(resultval) AS sd, max(resultval) AS "max",
    median(resultval) AS median, count(*) AS nobs
FROM clinical_variables
GROUP BY label, empi, period
