-- uses: datasets, kept_and_unlabelled
SELECT dataset, count(order_id) AS order_count, max(customer_prior_orders) AS max_prior_orders,
    quantile_cont(customer_prior_orders, 0.99) AS p99_prior_orders
FROM datasets LEFT JOIN kept_and_unlabelled USING (dataset)
GROUP BY dataset
