-- Results by whether, and why not, they can be read as a number.
-- uses: measurements
WITH kinds AS (
    SELECT concept, data_source,
        CASE
            WHEN result_value IS NULL OR regexp_full_match(result_value, '[[:space:]]*') THEN 'missing'
            WHEN amount IS NOT NULL THEN 'numeric'
            WHEN regexp_matches(result_value, '^[[:space:]]*[<>]') THEN 'censored'
            ELSE 'other'
        END AS kind
    FROM measurements
)
SELECT concept, data_source, count(*) AS n_rows,
    count(*) FILTER (kind = 'missing') AS n_missing, count(*) FILTER (kind = 'numeric') AS n_numeric,
    count(*) FILTER (kind = 'censored') AS n_censored, count(*) FILTER (kind = 'other') AS n_other
FROM kinds
GROUP BY concept, data_source
