-- uses: reason_verdicts
SELECT name AS reason_group, count(verdict) AS candidates, count(*) FILTER (verdict = 'weak') AS weak,
    count(*) FILTER (verdict = 'small_gap') AS small_gap, count(*) FILTER (verdict = 'small_cohort') AS small_cohort,
    count(*) FILTER (verdict = 'contradictions') AS contradictions,
    count(*) FILTER (verdict = 'qualified') AS qualified, count(*) FILTER (is_shown) AS shown
FROM (SELECT unnest(split('payment membership history delivery discount family channel gift price all', ' ')) AS name)
LEFT JOIN reason_verdicts ON name IN (reason_group, 'all')
GROUP BY name
