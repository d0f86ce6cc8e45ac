-- All evidence with its status and reason: once by the current rules, and once as legacy deliveries had it.
-- uses: hba1c_period_summary, diabetes_drug_evidence, diabetes_diagnosis_evidence
WITH joined AS (
    SELECT * REPLACE (
        coalesce(hba1c_flg, -9) AS hba1c_flg, coalesce(physcn_flg, false) AS physcn_flg,
        coalesce(t1drx_count, 0) AS t1drx_count, coalesce(t2drx_count, 0) AS t2drx_count,
        coalesce(t1ddx_count, 0) AS t1ddx_count, coalesce(t2ddx_count, 0) AS t2ddx_count)
    FROM hba1c_period_summary
    FULL JOIN diabetes_drug_evidence USING (empi, period)
    FULL JOIN diabetes_diagnosis_evidence USING (empi, period)
), variants AS (
    SELECT false AS legacy, * REPLACE (
        min(t1drxdt_min) OVER subject AS t1drxdt_min, min(t2drxdt_min) OVER subject AS t2drxdt_min,
        min(t1ddxdt_min) OVER subject AS t1ddxdt_min, min(t2ddxdt_min) OVER subject AS t2ddxdt_min,
        coalesce(bool_or(rxout) OVER subject, false) AS rxout, coalesce(bool_or(dxout) OVER subject, false) AS dxout)
    FROM joined
    WINDOW subject AS (PARTITION BY empi)
    UNION ALL
    SELECT true, * REPLACE (physcndia_sum * 0 AS physcndia_sum, false AS physcn_flg) FROM joined
)
SELECT *,
    CASE
        WHEN coalesce(dxout, true) THEN 0
        WHEN t2ddx_count > 0 AND t1drx_count > 0 THEN if(if(t2drx_count > 0, NOT rxout, physcn_flg), 2, 0)
        WHEN t2ddx_count > 0 THEN if(t2drx_count = 0 AND hba1c_flg = 2, 2, 0)
        WHEN t2drx_count > 0 THEN if(hba1c_flg = 2, 2, 0)
        ELSE if(t1drx_count = 0 AND hba1c_flg = 1, 1, 0)
    END AS ruled,
    if(ruled > 0, 8, list_position([
        hba1c_flg > 0, t1ddx_count > 0, t2ddx_count > 0, t1drx_count > 0, t2drx_count > 0,
        coalesce(dxout, true), coalesce(rxout, true), true], true))::INTEGER AS suspicious_unknown,
    if(suspicious_unknown < 8, 1.5, ruled)::DOUBLE AS t2dcase
FROM variants
