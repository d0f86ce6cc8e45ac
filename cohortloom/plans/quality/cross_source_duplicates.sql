-- Values that both sources hold for one subject, concept and day.
-- uses: measurements
SELECT empi, concept, event_day AS result_day, amount AS result_number,
    count(*) FILTER (source_table = 'vitals') AS n_vitals, count(*) FILTER (source_table = 'labs') AS n_labs
FROM measurements
WHERE event_day IS NOT NULL AND amount IS NOT NULL
GROUP BY ALL
HAVING n_vitals > 0 AND n_labs > 0
