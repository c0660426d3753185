-- uses: kept_orders
SELECT order_id, coalesce(placed, 0) AS order_rows, coalesce(scored, 0) AS score_rows,
    CASE WHEN scored IS NULL THEN 'not_scored' WHEN placed IS NULL THEN 'no_order' ELSE 'count_differs' END AS problem
FROM (
    SELECT order_id, count(*) AS placed FROM kept_orders
    WHERE order_placed_at >= '2025-11-01' AND order_placed_at < '2026-07-01' GROUP BY order_id
)
FULL JOIN (SELECT order_id, count(*) AS scored FROM past_scores GROUP BY order_id) USING (order_id)
WHERE placed IS DISTINCT FROM scored
