-- uses: reason_verdicts, score_orders
SELECT order_id, score,
    coalesce(string_agg(reason_group, ',' ORDER BY place) FILTER (is_shown AND contribution > 0), '') AS groups_up,
    coalesce(string_agg(reason_group, ',' ORDER BY place) FILTER (is_shown AND contribution < 0), '') AS groups_down,
    (count(*) FILTER (verdict = 'contradictions'))::INT AS contradictions
FROM reason_verdicts JOIN score_orders USING (order_id)
GROUP BY order_id, score
