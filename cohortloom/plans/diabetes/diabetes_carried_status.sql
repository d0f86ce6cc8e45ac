-- The greatest status so far of every subject with evidence, in each of the ten periods.
-- uses: diabetes_period_status
SELECT empi, up_to::INTEGER AS period, max(t2dcase) FILTER (found_in <= up_to) AS rt2dcase
FROM (SELECT empi, t2dcase, period AS found_in, unnest(range(1, 11)) AS up_to FROM diabetes_period_status)
GROUP BY empi, up_to
