-- The status of every subject and period with evidence.
-- uses: classified_periods
SELECT empi, period, t1drx_count, t2drx_count, t1ddx_count, t2ddx_count, rxout, dxout, t2dcase, suspicious_unknown
FROM classified_periods
WHERE NOT legacy
