-- Type 1, type 2 and physician-entered diagnoses per subject and period, and which type came first.
-- uses: concept_rows
WITH counted AS (
    SELECT empi, period,
        count(event_time) FILTER (concept = 't1_diagnosis') AS t1ddx_count,
        count(event_time) FILTER (concept = 't2_diagnosis') AS t2ddx_count,
        (sum(if(upper(code_type) IN ('LMR', 'ONCALL'), 1, 0))
            FILTER (concept = 't2_diagnosis'))::BIGINT AS physcndia_sum,
        coalesce(physcndia_sum >= 2, false) AS physcn_flg,
        min(min(event_time) FILTER (concept = 't1_diagnosis')) OVER (PARTITION BY empi) AS t1ddxdt_min,
        min(min(event_time) FILTER (concept = 't2_diagnosis')) OVER (PARTITION BY empi) AS t2ddxdt_min
    FROM concept_rows
    WHERE concept IN ('t1_diagnosis', 't2_diagnosis')
    GROUP BY empi, period
)
SELECT *, coalesce(t1ddxdt_min < t2ddxdt_min, false) AS dxout FROM counted
