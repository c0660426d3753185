WITH segments AS (
    SELECT unnest(['overall', 'month', 'sales_channel', 'payment_mode', 'shield_member', 'family']) AS dimension,
        unnest(['all', strftime(order_placed_at, '%Y-%m'), sales_channel, payment_mode,
                coalesce(shield_member, 'MISSING'), coalesce(family, 'UNKNOWN')]) AS segment,
        returned
    FROM labelled_orders LEFT JOIN customer_accounts USING (customer_id) LEFT JOIN product_catalog USING (sku)
)
SELECT dimension, segment, count(*) AS order_count, sum(returned)::BIGINT AS return_count, avg(returned) AS return_rate
FROM segments GROUP BY ALL
