-- Lifetime extremes of four measurements.
-- uses: measurements
SELECT empi,
    max(amount) FILTER (concept = 'hba1c') AS max_a1c,
    max(amount) FILTER (concept = 'microalbumin') AS microalb_max,
    max(amount) FILTER (concept = 'hdl') AS max_hdl,
    min(amount) FILTER (concept = 'hdl') AS min_hdl,
    max(amount) FILTER (concept = 'triglycerides') AS max_trig,
    min(amount) FILTER (concept = 'triglycerides') AS min_trig
FROM measurements
WHERE concept IN ('hba1c', 'microalbumin', 'hdl', 'triglycerides')
GROUP BY empi
