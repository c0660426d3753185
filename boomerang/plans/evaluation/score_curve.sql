-- uses: logged_scores
SELECT model, score AS threshold, count(*) AS rows_at, sum(returned)::BIGINT AS returns_at,
    (sum(count(*)) OVER falling)::BIGINT AS flagged_count,
    (sum(sum(returned)) OVER falling)::BIGINT AS flagged_returns,
    flagged_returns / flagged_count AS flagged_precision,
    flagged_returns / nullif(sum(sum(returned)) OVER (PARTITION BY model), 0) AS recall,
    (flagged_count - flagged_returns) / nullif(sum(sum(1 - returned)) OVER (PARTITION BY model), 0)
        AS false_positive_rate
FROM logged_scores GROUP BY model, score
WINDOW falling AS (PARTITION BY model ORDER BY score DESC)
