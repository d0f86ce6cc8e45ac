-- HbA1c statistics and band per subject and period.
-- uses: measurements
SELECT empi, period,
    max(amount) AS hba1c_max, avg(amount) AS hba1c_mean, stddev_samp(amount) AS hba1c_std, count(amount) AS hba1c_count,
    CASE
        WHEN hba1c_max >= 6.5 THEN 2
        WHEN hba1c_max >= 5.7 THEN 1
        WHEN hba1c_max IS NULL THEN -9
        ELSE 0
    END AS hba1c_flg
FROM measurements
WHERE concept = 'hba1c'
GROUP BY empi, period
