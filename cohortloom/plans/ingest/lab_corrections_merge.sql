-- The last word on each laboratory result, unless that cancels it.
-- uses: event_rows
WITH winners AS (
    SELECT empi, test_id, event_time AS measured_at, group_id, result_value, test_status, delivered_at
    FROM event_rows
    WHERE source_table = 'labs' AND test_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY empi, test_id, event_time
        ORDER BY delivered_at DESC, if(correction_flag = 'C', 0, 1), if(test_status = 'Cancelled', 0, 1),
            result_value DESC, group_id DESC, test_status DESC
    ) = 1
)
SELECT * FROM winners WHERE test_status IS DISTINCT FROM 'Cancelled'
