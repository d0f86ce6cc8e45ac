-- Type 1 and type 2 prescriptions per subject and period, and which kind came first.
-- uses: concept_rows
WITH counted AS (
    SELECT empi, period,
        count(event_time) FILTER (concept = 't1_drug') AS t1drx_count,
        count(event_time) FILTER (concept = 't2_drug') AS t2drx_count,
        min(min(event_time) FILTER (concept = 't1_drug')) OVER (PARTITION BY empi) AS t1drxdt_min,
        min(min(event_time) FILTER (concept = 't2_drug')) OVER (PARTITION BY empi) AS t2drxdt_min
    FROM concept_rows
    WHERE concept = 't2_drug' OR (concept = 't1_drug'
        AND lower(clinic) IS DISTINCT FROM 'emergency' AND NOT coalesce(medication ILIKE '%aspartame%', false))
    GROUP BY empi, period
)
SELECT *, coalesce(t1drxdt_min < t2drxdt_min, false) AS rxout FROM counted
