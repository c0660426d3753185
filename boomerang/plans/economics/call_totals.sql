SELECT threshold, count(score) AS flagged, count(*) FILTER (returned = 1) AS caught,
    700 / (SELECT greatest(count(*), 1) FROM past_scores) AS per_month
FROM (SELECT unnest([0.08, 0.10, 0.12, 0.15, 0.20, 0.25, 0.30]::DOUBLE[]) AS threshold)
LEFT JOIN past_scores ON score >= threshold
GROUP BY threshold
