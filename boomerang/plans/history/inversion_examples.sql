-- uses: counter_steps, counter_inversions
SELECT customer_id, order_id, order_placed_at, customer_prior_orders, customer_prior_returns, returned, sales_channel
FROM counter_steps
WHERE customer_id IN (SELECT customer_id FROM counter_inversions ORDER BY customer_id LIMIT 5)
