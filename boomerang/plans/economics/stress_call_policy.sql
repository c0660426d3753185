-- uses: call_totals
SELECT prevention_rate, threshold, 45 / (prevention_rate * 1150) AS break_even, flagged * per_month AS monthly_flagged,
    (prevention_rate * 1150 * caught - 45 * flagged) * per_month AS monthly_net,
    row_number() OVER (PARTITION BY prevention_rate ORDER BY round(monthly_net, 6) DESC, threshold) = 1
        AS is_best_threshold,
    row_number() OVER (ORDER BY round(monthly_net, 6) DESC, prevention_rate, threshold) = 1 AS is_best_overall
FROM (SELECT *, unnest([0.10, 0.15, 0.20, 0.25, 0.35]::DOUBLE[]) AS prevention_rate FROM call_totals)
