-- uses: call_totals
SELECT flagged AS flagged_count, caught AS flagged_returns, flagged * per_month AS monthly_flagged,
    caught / nullif(flagged, 0) AS flagged_precision, 45 * flagged / nullif(1150 * caught, 0) AS min_prevention_rate,
    0.35 - min_prevention_rate AS safety_margin
FROM call_totals WHERE threshold = 0.12
