-- Each period's status beside that of legacy deliveries.
-- uses: classified_periods
SELECT empi, period, present.t2dcase, past.t2dcase AS legacy_t2dcase, past.suspicious_unknown AS legacy_reason,
    present.t2dcase <> past.t2dcase AS changed
FROM classified_periods AS present JOIN classified_periods AS past USING (empi, period)
WHERE past.legacy AND NOT present.legacy
