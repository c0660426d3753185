WITH grid AS (
    SELECT *, unnest([0.1118, 0.20, 0.30]::DOUBLE[]) AS threshold
    FROM (
        SELECT *, unnest([0.06, 0.12, 0.18]::DOUBLE[]) AS cancel_rate
        FROM (SELECT unnest([0.10, 0.15, 0.20, 0.30]::DOUBLE[]) AS margin)
    )
), gains AS (
    SELECT grid.*, 700 / (SELECT count(*) FROM past_scores) AS per_month,
        cancel_rate * (1150 * returned - margin * order_value_inr * (1 - returned)) AS held,
        held + (1 - cancel_rate) * 0.35 * 1150 * returned - 45 AS held_and_called
    FROM grid LEFT JOIN past_scores ON score >= threshold
)
SELECT margin, cancel_rate, threshold, coalesce(fsum(held * per_month), 0) AS hold_monthly_net,
    coalesce(fsum(held_and_called * per_month), 0) AS hold_call_monthly_net, hold_monthly_net > 0 AS hold_profitable
FROM gains GROUP BY margin, cancel_rate, threshold
