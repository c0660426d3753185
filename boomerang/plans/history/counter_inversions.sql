-- uses: counter_steps
SELECT customer_id, count(*) AS order_count, count(*) FILTER (step < 0) AS inversion_count,
    min(order_placed_at) FILTER (step < 0) AS first_inversion_at
FROM counter_steps GROUP BY customer_id HAVING inversion_count > 0
