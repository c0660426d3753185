-- uses: call_totals
WITH priced AS (
    SELECT *, (0.35e0 * return_cost * caught - 45 * flagged) * per_month AS net
    FROM (SELECT *, unnest([600, 1150]) AS return_cost FROM call_totals)
)
SELECT return_cost, 45 / (0.35e0 * return_cost) AS break_even,
    max(flagged * per_month) FILTER (threshold = 0.12) AS monthly_flagged,
    max(net) FILTER (threshold = 0.12) AS monthly_net,
    first(threshold ORDER BY round(net, 6) DESC, threshold) AS best_threshold, max(net) AS best_monthly_net
FROM priced GROUP BY return_cost
