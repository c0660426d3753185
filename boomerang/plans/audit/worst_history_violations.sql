-- uses: all_orders
SELECT dataset,
    (row_number() OVER (PARTITION BY dataset ORDER BY excess DESC, order_id, source, order_placed_at, customer_id,
                        customer_prior_orders, returned))::INT AS excess_rank,
    order_id, source, order_placed_at, customer_id, customer_prior_orders, customer_prior_returns, returned, excess
FROM (SELECT *, customer_prior_returns::BIGINT - customer_prior_orders AS excess FROM all_orders)
WHERE excess > 0
QUALIFY excess_rank <= 20
