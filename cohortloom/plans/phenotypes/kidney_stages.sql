-- Kidney disease stages from diagnoses or persistently low filtration.
-- uses: egfr_series, persistent_low_egfr, renal_diagnosis_evidence
WITH diagnosed AS (
    SELECT empi, bool_or(disease = 'renal') AS renal, bool_or(disease = 'esrd') AS end_stage
    FROM renal_diagnosis_evidence GROUP BY empi
), tested AS (
    SELECT empi, min(egfr) AS least_egfr, true AS was_tested FROM egfr_series GROUP BY empi
), lasting AS (
    SELECT empi, min(egfr_limit) AS least_limit FROM persistent_low_egfr WHERE persistent GROUP BY empi
)
SELECT empi,
    if(renal OR least_limit <= 60, 1, NULL) AS ckd_60,
    if(end_stage OR least_limit <= 45, 1, NULL) AS ckd_45,
    if(end_stage OR least_limit <= 30, 1, NULL) AS ckd_30,
    if(end_stage OR least_limit <= 15, 1, NULL) AS esrd,
    CASE WHEN renal OR least_egfr < 60 THEN 1 WHEN was_tested THEN 0 END AS ckd_control
FROM diagnosed FULL JOIN tested USING (empi) LEFT JOIN lasting USING (empi)
