-- HbA1c in the year before and the year after the first type 2 drug.
-- uses: concept_rows, measurements
WITH starts AS (
    SELECT empi, min(event_day) AS start_day FROM concept_rows
    WHERE concept = 't2_drug' AND event_day IS NOT NULL GROUP BY empi
)
SELECT empi, start_day,
    count(amount) FILTER (event_day - start_day BETWEEN -365 AND 0) AS n_before,
    avg(amount) FILTER (event_day - start_day BETWEEN -365 AND 0) AS mean_before,
    count(amount) FILTER (event_day - start_day BETWEEN 1 AND 365) AS n_after,
    avg(amount) FILTER (event_day - start_day BETWEEN 1 AND 365) AS mean_after
FROM starts LEFT JOIN (SELECT * FROM measurements WHERE concept = 'hba1c') USING (empi)
GROUP BY empi, start_day
