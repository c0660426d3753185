-- uses: request_scores
SELECT order_id, request_id, received_at, score,
    CASE WHEN p < 0.08 THEN 'Low' WHEN p < 0.12 THEN 'Medium' WHEN p < 0.25 THEN 'High' ELSE 'Very high' END
        AS risk_band,
    if(p >= 0.12, 'Call customer to confirm before dispatch', 'Dispatch as normal') AS recommended_action,
    count(*) OVER (PARTITION BY order_id) AS request_count
FROM request_scores JOIN parse_requests USING (request_id) JOIN scoring_requests USING (request_id)
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC, request_id DESC) = 1
