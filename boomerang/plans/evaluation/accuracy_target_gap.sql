-- uses: score_curve
WITH reached AS (
    SELECT recall_pct, (SELECT avg(returned) FROM past_scores) AS return_rate, max(threshold) AS highest,
        arg_max(flagged_precision, threshold) AS reached_precision
    FROM (SELECT unnest([60, 70, 80, 85, 90, 95, 100]) AS recall_pct, (SELECT sum(returned) FROM past_scores) AS total)
    LEFT JOIN score_curve ON model = 'champion' AND total > 0 AND 100 * flagged_returns >= recall_pct * total
    GROUP BY recall_pct
)
SELECT recall_pct, return_rate, 0.05 - return_rate * (1 - recall_pct / 100) AS allowed_false_share,
    if(allowed_false_share > 0,
       return_rate * recall_pct / 100 / (return_rate * recall_pct / 100 + allowed_false_share), NULL)
        AS needed_precision,
    highest AS threshold, reached_precision, coalesce(reached_precision >= needed_precision, false) AS reachable
FROM reached
