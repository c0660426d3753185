-- uses: counter_steps
SELECT count(DISTINCT customer_id) AS repeat_customers, count(*) AS repeat_orders, count(step) AS pair_count,
    repeat_customers - count(DISTINCT customer_id) FILTER (step < 0) AS monotone_customers,
    count(*) FILTER (customer_prior_orders = orders_before) AS exact_orders,
    count(*) FILTER (step = 1) AS step_pairs,
    monotone_customers / nullif(repeat_customers, 0) AS monotone_share,
    exact_orders / nullif(repeat_orders, 0) AS exact_share,
    step_pairs / nullif(pair_count, 0) AS step_share
FROM counter_steps WHERE customer_orders > 1
