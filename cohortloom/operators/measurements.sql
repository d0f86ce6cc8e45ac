-- The rows of the measurement concepts, with their value as a number and, for weights, in pounds.
-- uses: concept_rows
SELECT *,
    if(source_table = 'vitals', 'Phy', 'Lab') AS data_source,
    regexp_replace(
        if(concept = 'hba1c', regexp_replace(result_value, '[%a-zA-Z]', '', 'g'), result_value),
        '^[[:space:]]+|[[:space:]]+$', '', 'g') AS cleaned,
    CASE WHEN regexp_full_match(cleaned, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(TRY_CAST(cleaned AS DOUBLE)) THEN TRY_CAST(cleaned AS DOUBLE) END AS amount,
    if(concept = 'weight' AND lower(units) IN ('kilogram', 'kilograms'), amount * 2.2046, amount) AS converted
FROM concept_rows
WHERE source_table IN ('vitals', 'labs')
    AND concept IN ('weight', 'bmi', 'microalbumin', 'hba1c', 'glucose', 'creatinine', 'egfr', 'hdl', 'triglycerides')
