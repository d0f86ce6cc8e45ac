-- The least-squares slope through each subject's daily mean eGFR.
-- uses: egfr_series
WITH points AS (
    SELECT empi, measured_at::DATE AS point_day, avg(egfr) AS egfr
    FROM egfr_series WHERE measured_at IS NOT NULL AND egfr IS NOT NULL GROUP BY ALL
)
SELECT empi, count(*) AS n_days, min(point_day) AS first_day, max(point_day) AS last_day, avg(egfr) AS mean_egfr,
    regr_slope(egfr, point_day - DATE '2000-01-01') * 365.25 AS slope_per_year
FROM points
GROUP BY empi
HAVING count(*) >= 2
