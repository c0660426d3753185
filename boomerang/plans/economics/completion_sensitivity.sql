-- uses: call_totals
SELECT completion_rate, flagged * per_month AS monthly_flagged, completion_rate * monthly_flagged AS monthly_calls,
    45 * monthly_calls AS monthly_spend, completion_rate * 0.35 * 1150 * caught * per_month AS monthly_gross,
    monthly_gross - monthly_spend AS monthly_net
FROM (SELECT *, unnest([0.6, 0.8, 1.0]::DOUBLE[]) AS completion_rate FROM call_totals WHERE threshold = 0.12)
