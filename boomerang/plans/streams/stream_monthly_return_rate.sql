SELECT strftime(order_placed_at, '%Y-%m') AS placed_month, count(*) AS raw_count,
    count(*) FILTER (is_kept) AS kept_count, count(*) FILTER (is_kept AND returned = 1) AS return_count,
    avg(returned) FILTER (is_kept) AS return_rate
FROM (SELECT *, source = 'crm' OR count(*) OVER (PARTITION BY order_id) = 1 AS is_kept FROM labelled_orders)
GROUP BY placed_month
