-- One row per event row and term that its tested column passes.
-- DuckDB's word boundaries know only ASCII, so other word characters are first replaced by one that is.
-- uses: event_rows, listed_terms
WITH fields AS (
    UNPIVOT (SELECT * EXCLUDE (delivered_at, date_field, written, item, event_time, event_day, period) FROM event_rows)
    ON COLUMNS(* EXCLUDE (row_id, source_table)) INTO NAME tested_column VALUE field
), passing AS (
    SELECT DISTINCT concept, source_table, tested_column, term, field
    FROM (SELECT DISTINCT source_table, tested_column, field FROM fields)
    JOIN listed_terms USING (source_table, tested_column)
    WHERE CASE match_method
        WHEN 'exact' THEN field = term
        ELSE regexp_matches(
            regexp_replace(field, '[^a-zA-Z\PL]|[^0-9\P{Nd}]|\pM', '_', 'g'), '\b' || term || '\b', 'i')
    END
)
SELECT row_id, passing.* FROM fields JOIN passing USING (source_table, tested_column, field)
