-- uses: policy_threshold_sweep
SELECT policy, threshold AS best_threshold, monthly_flagged, monthly_net,
    (row_number() OVER (ORDER BY round(monthly_net, 6) DESC, policy_no))::INT AS policy_rank,
    policy_rank = 1 AS is_winner
FROM (
    FROM policy_threshold_sweep
    QUALIFY row_number() OVER (PARTITION BY policy ORDER BY round(monthly_net, 6) DESC, threshold) = 1
)
JOIN policy_names USING (policy)
