-- Laboratory glucose results of 2018.
-- uses: concept_rows
SELECT empi, event_time AS seq_date_time, group_id, specimen_type, result_value, 1 AS glucose
FROM concept_rows
WHERE concept = 'glucose' AND source_table = 'labs' AND year(event_time) = 2018
