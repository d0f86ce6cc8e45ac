-- Reported eGFR, and the 2009 CKD-EPI equation for each creatinine result and demographics row.
-- uses: measurements
WITH inputs AS (
    SELECT empi, event_time, if(amount > 0, amount, NULL) AS c,
        CASE WHEN regexp_full_match(age, '[[:space:]]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[[:space:]]*')
            THEN TRY_CAST(age AS DOUBLE) END AS age_years,
        if(gender = 'Female', 0.7, 0.9)::DOUBLE AS k,
        if(gender = 'Female', -0.329, -0.411)::DOUBLE AS a,
        if(gender = 'Female', 1.018, 1)::DOUBLE AS s,
        if(race ILIKE '%black%' AND gender IN ('Female', 'Male'), 1.159, 1)::DOUBLE AS r
    FROM measurements LEFT JOIN demographics USING (empi)
    WHERE concept = 'creatinine'
)
SELECT empi, event_time AS measured_at, 'reported' AS origin, amount AS egfr FROM measurements WHERE concept = 'egfr'
UNION ALL
SELECT empi, event_time, 'computed', 141 * pow(c / k, if(c < k, a, -1.209)) * pow(0.993, age_years) * s * r FROM inputs
