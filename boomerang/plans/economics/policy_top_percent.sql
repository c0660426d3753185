-- uses: policy_names, order_gains
WITH grid AS (
    SELECT policy, top_pct, falling[(len(falling) * top_pct + 99) // 100] AS cutoff_score
    FROM (
        SELECT policy, unnest([5, 10, 20, 30, 40]) AS top_pct,
            (SELECT list(score ORDER BY score DESC) FROM past_scores) AS falling
        FROM policy_names
    )
)
SELECT grid.policy, top_pct, cutoff_score, count(gain) AS flagged_count,
    coalesce(fsum(per_month), 0) AS monthly_flagged, coalesce(fsum(gain * per_month), 0) AS monthly_net
FROM grid LEFT JOIN order_gains ON order_gains.policy = grid.policy AND score >= cutoff_score
GROUP BY ALL
