-- The distinct ids on each study's list.
SELECT DISTINCT cohort, regexp_replace(listed_id, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS empi
FROM cohort_lists
WHERE empi <> ''
