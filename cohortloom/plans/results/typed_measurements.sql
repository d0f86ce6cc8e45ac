-- All measurements with parsed times and numbers.
-- uses: measurements
SELECT empi, concept, data_source, event_time AS measured_at, strftime(event_time, '%m/%d/%Y') AS date_text, period,
    result_value, converted AS result_number
FROM measurements
