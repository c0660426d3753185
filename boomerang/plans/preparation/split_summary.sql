-- uses: kept_orders
SELECT split_name,
    min(order_placed_at)::DATE AS first_date,
    max(order_placed_at)::DATE AS last_date,
    count(order_id) AS order_count,
    count(order_id) / nullif((SELECT count(*) FROM kept_orders), 0) AS order_share,
    count(*) FILTER (returned = 1) AS return_count,
    avg(returned) AS return_rate
FROM (VALUES
    ('fit', TIMESTAMP '-infinity', TIMESTAMP '2026-04-01'),
    ('validation', TIMESTAMP '2026-04-01', TIMESTAMP '2026-07-01'),
    ('total', TIMESTAMP '-infinity', TIMESTAMP 'infinity')
) splits(split_name, starts, ends)
LEFT JOIN kept_orders ON order_placed_at >= starts AND order_placed_at < ends
GROUP BY split_name
