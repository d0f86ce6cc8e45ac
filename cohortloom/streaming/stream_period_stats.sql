-- Laboratory statistics per concept, subject and period, once all results have arrived.
-- uses: measurements
SELECT concept, empi, period, count(*) AS nobs, avg(amount) AS mean, stddev_samp(amount) AS sd,
    min(amount) AS "min", max(amount) AS "max"
FROM measurements
WHERE source_table = 'labs' AND year(event_time) >= 2000
GROUP BY concept, empi, period
