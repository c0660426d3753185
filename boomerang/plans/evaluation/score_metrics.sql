-- uses: scores_by_period
WITH placed AS (
    SELECT *,
        avg(returned) OVER (PARTITION BY model, period ORDER BY score DESC) AS precision_here,
        sum(1 - returned) OVER (PARTITION BY model, period ORDER BY score)
            - sum(1 - returned) OVER (PARTITION BY model, period, score) / 2 AS outscored
    FROM scores_by_period
)
SELECT model, period, count(*) AS order_count, sum(returned)::BIGINT AS return_count,
    avg(outscored) FILTER (returned = 1) / nullif(sum(1 - returned), 0) AS roc_auc,
    if(min(returned) = 0, avg(precision_here) FILTER (returned = 1), NULL) AS average_precision,
    avg((score - returned) ** 2) AS brier,
    avg(-ln(least(greatest(if(returned = 1, score, 1 - score), pow(2, -52)), 1 - pow(2, -52)))) AS log_loss,
    avg(((score >= 0.5) = (returned = 1))::INT) AS accuracy,
    avg(1 - returned) AS never_returned_accuracy
FROM placed GROUP BY model, period
