-- uses: policy_names, order_gains
WITH grid AS (
    SELECT *, unnest([0.10, 0.1118, 0.15, 0.20, 0.30]::DOUBLE[]) AS threshold
    FROM (SELECT policy, unnest(['Y', 'N']) AS shield_member FROM policy_names WHERE policy NOT LIKE '%non_members')
)
SELECT grid.shield_member, threshold, grid.policy, count(gain) AS flagged_count,
    coalesce(fsum(gain * per_month), 0) AS monthly_net
FROM grid
LEFT JOIN order_gains own ON own.policy = grid.policy AND own.shield_member = grid.shield_member AND score >= threshold
GROUP BY ALL
