-- uses: kept_orders
SELECT strftime(order_placed_at, '%Y-%m') AS placed_month, count(*) AS order_count,
    sum(returned)::BIGINT AS return_count, avg(returned) AS return_rate
FROM kept_orders JOIN customer_accounts USING (customer_id)
WHERE shield_member = 'Y'
GROUP BY ALL
