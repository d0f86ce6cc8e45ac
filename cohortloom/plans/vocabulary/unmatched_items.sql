-- The 50 most frequent items of each table among the rows that match no concept.
-- uses: event_rows, concept_rows
SELECT source_table,
    (row_number() OVER (PARTITION BY source_table ORDER BY count(*) DESC, item))::INTEGER AS item_rank,
    item, count(*) AS n_rows, count(DISTINCT empi) AS n_subjects
FROM event_rows ANTI JOIN concept_rows USING (row_id)
WHERE item IS NOT NULL
GROUP BY source_table, item
QUALIFY item_rank <= 50
