-- uses: prepare_features, logged_scores
WITH past_cells AS (
    SELECT payment_mode, shield_member, family, sales_channel, count(*) AS past_rows FROM past_scores GROUP BY ALL
), cells AS (
    SELECT payment_mode, shield_member, family, sales_channel, 'all' AS "all", past_rows, count(*) AS orders
    FROM prepare_features LEFT JOIN past_cells USING (payment_mode, shield_member, family, sales_channel)
    WHERE dataset = 'unlabelled' GROUP BY ALL
), sizes AS (
    SELECT slice_column, slice_value, sum(orders)::BIGINT AS current_orders,
        sum(if(past_rows > 0, orders, 0))::BIGINT AS covered_orders
    FROM (
        FROM cells UNPIVOT (slice_value FOR slice_column IN (payment_mode, shield_member, family, sales_channel, "all"))
        UNION ALL BY NAME SELECT 'all' AS slice_column, 'all' AS slice_value, 0 AS orders
    ) GROUP BY ALL
), weighted AS (
    SELECT *, orders / past_rows AS w, w * returned AS w_returned, w * (1 - returned) AS w_kept
    FROM logged_scores JOIN cells USING (payment_mode, shield_member, family, sales_channel)
), placed AS (
    SELECT *, sum(w_returned) OVER falling / sum(w) OVER falling AS precision_here,
        sum(w_kept) OVER (PARTITION BY model, slice_column, slice_value ORDER BY score)
            - sum(w_kept) OVER (PARTITION BY model, slice_column, slice_value, score) / 2 AS outscored
    FROM weighted UNPIVOT (slice_value FOR slice_column IN (payment_mode, shield_member, family, sales_channel, "all"))
    WINDOW falling AS (PARTITION BY model, slice_column, slice_value ORDER BY score DESC)
), figures AS (
    SELECT model, slice_column, slice_value, sum(w_returned) / sum(w) AS return_rate,
        sum(w_returned * outscored) / nullif(sum(w_returned) * sum(w_kept), 0) AS roc_auc,
        if(sum(w_kept) > 0, sum(w_returned * precision_here) / nullif(sum(w_returned), 0), NULL) AS average_precision,
        sum(w * (score - returned) ** 2) / sum(w) AS brier,
        sum(-w * ln(least(greatest(if(returned = 1, score, 1 - score), pow(2, -52)), 1 - pow(2, -52)))) / sum(w)
            AS log_loss,
        700 * sum(if(score >= 0.12, w * (0.35e0 * 1150 * returned - 45), 0)) / sum(w) AS monthly_net
    FROM placed GROUP BY ALL
)
FROM (SELECT unnest(['champion', 'challenger']) AS model, * FROM sizes)
LEFT JOIN figures USING (model, slice_column, slice_value)
