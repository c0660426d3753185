-- uses: kept_orders
SELECT shield_member, count(DISTINCT customer_id) AS customer_count, min(signup_date) AS first_signup,
    max(signup_date) AS last_signup, count(order_id) AS order_count, min(order_placed_at) AS first_placed_at,
    max(order_placed_at) AS last_placed_at
FROM (SELECT unnest(['Y', 'N']) AS shield_member)
LEFT JOIN customer_accounts USING (shield_member)
LEFT JOIN kept_orders USING (customer_id)
GROUP BY shield_member
