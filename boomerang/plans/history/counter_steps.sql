-- uses: kept_orders
SELECT *, customer_prior_orders::BIGINT - lag(customer_prior_orders) OVER in_time AS step,
    row_number() OVER in_time - 1 AS orders_before, count(*) OVER (PARTITION BY customer_id) AS customer_orders
FROM kept_orders
WHERE customer_prior_orders IS NOT NULL
WINDOW in_time AS (PARTITION BY customer_id ORDER BY order_placed_at, order_id, customer_prior_orders)
