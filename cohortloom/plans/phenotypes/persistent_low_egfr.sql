-- The span of each subject's dated eGFR below each limit.
-- uses: egfr_series
SELECT empi, egfr_limit, min(measured_at) AS first_low, max(measured_at) AS last_low,
    date_diff('second', first_low, last_low) // 86400 AS span_days, span_days >= 30 AS persistent
FROM (SELECT *, unnest([60, 45, 30, 15]) AS egfr_limit FROM egfr_series)
WHERE egfr < egfr_limit AND measured_at IS NOT NULL
GROUP BY empi, egfr_limit
