SELECT threshold_pct::INT AS threshold_pct, count(*) FILTER (score >= threshold_pct / 100) AS flagged_count,
    count(*) FILTER ((score >= threshold_pct / 100) = (returned = 1)) AS correct_count,
    correct_count / nullif(count(score), 0) AS accuracy, avg(1 - returned) AS never_returned_accuracy,
    row_number() OVER (ORDER BY correct_count DESC, threshold_pct) = 1 AS is_best
FROM range(1, 100) thresholds(threshold_pct) LEFT JOIN past_scores ON true
GROUP BY threshold_pct
