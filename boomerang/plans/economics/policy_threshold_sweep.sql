-- uses: policy_names, order_gains
SELECT grid.policy, threshold, count(gain) AS flagged_count, count(*) FILTER (returned = 1) AS flagged_returns,
    coalesce(fsum(gain), 0) AS total_net, coalesce(fsum(per_month), 0) AS monthly_flagged,
    coalesce(fsum(gain * per_month), 0) AS monthly_net, 45 / (0.35e0 * 1150) AS call_break_even
FROM (
    SELECT policy, unnest([0.05, 0.08, 0.10, 0.1118, 0.12, 0.15, 0.20, 0.25, 0.30, 0.40, 0.50]::DOUBLE[]) AS threshold
    FROM policy_names
) grid
LEFT JOIN order_gains ON order_gains.policy = grid.policy AND score >= threshold
GROUP BY grid.policy, threshold
