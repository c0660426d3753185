WITH months AS (
    SELECT strftime(order_placed_at, '%Y-%m') AS placed_month, count(*) AS order_count,
        count(*) FILTER (score >= 0.12) AS flagged_count,
        0.35e0 * count(*) FILTER (score >= 0.12 AND returned = 1) AS returns_prevented,
        coalesce(avg(returned) FILTER (score >= 0.12), 0) AS flagged_precision,
        sum(if(score >= 0.12, 0.35e0 * 1150 * returned - 45, 0)) AS total_net,
        flagged_count * 700 / order_count AS scaled_flagged, total_net * 700 / order_count AS scaled_net
    FROM past_scores GROUP BY placed_month
)
SELECT *, row_number() OVER (ORDER BY scaled_net, placed_month) = 1 AS is_worst,
    stddev_samp(round_even(scaled_net * 10, 0) / 10) OVER () AS net_std
FROM months
