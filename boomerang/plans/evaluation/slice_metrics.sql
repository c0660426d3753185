-- uses: logged_scores
WITH placed AS (
    SELECT *,
        avg(returned) OVER (PARTITION BY model, slice_column, slice_value ORDER BY score DESC) AS precision_here,
        sum(1 - returned) OVER (PARTITION BY model, slice_column, slice_value ORDER BY score)
            - sum(1 - returned) OVER (PARTITION BY model, slice_column, slice_value, score) / 2 AS outscored
    FROM logged_scores UNPIVOT (slice_value FOR slice_column IN (payment_mode, shield_member, family, sales_channel))
)
SELECT model, slice_column, slice_value, count(*) AS order_count, sum(returned)::BIGINT AS return_count,
    avg(returned) AS return_rate, avg(score) AS mean_score,
    avg(outscored) FILTER (returned = 1) / nullif(sum(1 - returned), 0) AS roc_auc,
    if(min(returned) = 0, avg(precision_here) FILTER (returned = 1), NULL) AS average_precision,
    avg((score - returned) ** 2) AS brier
FROM placed GROUP BY model, slice_column, slice_value
