-- The highest weight and BMI, and whether they mean obesity.
-- uses: measurements
SELECT empi,
    max(converted) FILTER (concept = 'weight') AS weight_max,
    max(converted) FILTER (concept = 'bmi') AS bmi_max,
    if(weight_max >= 260 OR bmi_max >= 30, 1, 0) AS obese,
    if(weight_max >= 345 OR bmi_max >= 30, 1, 0) AS morbid_obese
FROM measurements
WHERE concept IN ('weight', 'bmi')
GROUP BY empi
