-- uses: reason_contributions, evidence_figures
WITH judged AS (
    SELECT order_id, reason_group, contribution, CASE
        WHEN abs(contribution) < 0.1 THEN 'weak'
        WHEN coalesce(round(abs(cohort_rate - compared_rate), 5), 0) < 0.03 THEN 'small_gap'
        WHEN (cohort_count < 200 OR compared_count < 200) AND (reason_group, cohort) != ('history', '3+')
            THEN 'small_cohort'
        WHEN (contribution > 0) != (cohort_rate > compared_rate) THEN 'contradictions'
        ELSE 'qualified'
    END AS verdict
    FROM (UNPIVOT reason_contributions ON COLUMNS(* EXCLUDE (order_id)) INTO NAME reason_group VALUE contribution)
    JOIN evidence_figures USING (order_id, reason_group)
)
SELECT *, row_number() OVER (
        PARTITION BY order_id, verdict, contribution > 0
        ORDER BY abs(contribution) DESC,
            strpos('payment membership history delivery discount family channel gift price', reason_group)
    ) AS place,
    verdict = 'qualified' AND place <= if(contribution > 0, 3, 2) AS is_shown
FROM judged
