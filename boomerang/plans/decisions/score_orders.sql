-- uses: reason_contributions
SELECT order_id, round_even(p * 1e6, 0) / 1e6 AS score,
    if(p >= 0.6, '60% or more', round_even(100 * p, 0)::INT || '%') AS display_score,
    CASE WHEN p < 0.08 THEN 'Low' WHEN p < 0.12 THEN 'Medium' WHEN p < 0.25 THEN 'High' ELSE 'Very high' END
        AS risk_band,
    if(p >= 0.12, 'Call customer to confirm before dispatch', 'Dispatch as normal') AS recommended_action
FROM (SELECT order_id, 1 / (1 + exp(-log_odds)) AS p FROM reason_contributions)
