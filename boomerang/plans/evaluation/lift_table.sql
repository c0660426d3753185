-- uses: logged_scores
WITH ranked AS (
    SELECT model, returned, row_number() OVER (PARTITION BY model ORDER BY score DESC, order_id, returned) AS place,
        count(*) OVER (PARTITION BY model) AS all_orders, sum(returned) OVER (PARTITION BY model) AS all_returns
    FROM logged_scores
)
SELECT model, top_pct, count(*) AS flagged_count, sum(returned)::BIGINT AS returns_caught,
    avg(returned) AS flagged_precision, if(all_returns = 0, 0, sum(returned) / all_returns) AS recall,
    if(all_returns = 0, 1, avg(returned) / (all_returns / all_orders)) AS lift
FROM (SELECT *, unnest([5, 10, 20, 30]) AS top_pct FROM ranked)
WHERE 100 * (place - 1) < all_orders * top_pct
GROUP BY model, top_pct, all_orders, all_returns
