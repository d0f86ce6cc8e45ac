-- The year of the glucose record nearest the anchor, with or without a result.
-- uses: clinical_variables
SELECT empi, first(dt_yr ORDER BY abs(dt_diff), dt_yr) AS dt_yr
FROM clinical_variables
WHERE label = 'Gluc' AND dt_diff IS NOT NULL
GROUP BY empi
