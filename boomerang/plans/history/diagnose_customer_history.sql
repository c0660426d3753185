-- uses: kept_orders, counter_consistency, counter_inversions
SELECT *, inverted_customers / nullif(repeat_customers, 0) AS inverted_share
FROM (
    SELECT count(*) AS order_count,
        count(*) FILTER (shield_member = 'Y') AS member_orders,
        count(*) FILTER (signup_date > order_placed_at::DATE) AS signup_after_orders,
        count(*) FILTER (shield_member = 'Y' AND signup_date > order_placed_at::DATE) AS member_signup_after_orders,
        (SELECT repeat_customers FROM counter_consistency) AS repeat_customers,
        (SELECT count(*) FROM counter_inversions) AS inverted_customers
    FROM kept_orders LEFT JOIN customer_accounts USING (customer_id)
)
