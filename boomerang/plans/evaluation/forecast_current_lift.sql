-- uses: prepare_features, logged_scores
WITH cells AS (
    SELECT payment_mode, shield_member, family, sales_channel, count(*) AS orders
    FROM prepare_features WHERE dataset = 'unlabelled' GROUP BY ALL
), weighted AS (
    SELECT model, score, order_id, returned,
        (orders / count(*) OVER (PARTITION BY model, payment_mode, shield_member, family, sales_channel))
            ::VARCHAR::DECIMAL(18, 6) AS w
    FROM logged_scores JOIN cells USING (payment_mode, shield_member, family, sales_channel)
), ranked AS (
    SELECT model, returned, w,
        sum(w) OVER (PARTITION BY model ORDER BY score DESC, order_id, returned ROWS UNBOUNDED PRECEDING) - w AS ahead,
        sum(w) OVER (PARTITION BY model) AS all_orders, sum(w * returned) OVER (PARTITION BY model) AS all_returns
    FROM weighted
), cut AS (
    SELECT *, least(w, greatest(ceil(all_orders * top_pct * 0.01) - ahead, 0)) AS taken
    FROM (SELECT *, unnest([5, 10, 20, 30]) AS top_pct FROM ranked)
)
SELECT model, top_pct, sum(taken)::DOUBLE AS flagged_count, sum(taken * returned)::DOUBLE AS returns_caught,
    returns_caught / flagged_count AS flagged_precision, if(all_returns = 0, 0, returns_caught / all_returns) AS recall,
    if(all_returns = 0, 1, flagged_precision / (all_returns / all_orders)) AS lift
FROM cut GROUP BY model, top_pct, all_orders, all_returns
