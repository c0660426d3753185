-- uses: kept_orders
WITH cells AS (
    SELECT coalesce(timing, 'Total') AS signup_timing, coalesce(shield_member, 'Total') AS membership,
        count(*) AS orders
    FROM (
        SELECT if(signup_date > order_placed_at::DATE, 'after_order', 'not_after') AS timing, shield_member
        FROM kept_orders JOIN customer_accounts USING (customer_id)
        WHERE shield_member IS NOT NULL
    )
    GROUP BY CUBE (timing, shield_member)
), grid AS (
    SELECT DISTINCT unnest(timings) AS signup_timing, membership
    FROM (SELECT list(signup_timing) OVER () AS timings, membership FROM cells)
)
SELECT signup_timing, membership, coalesce(orders, 0) AS order_count
FROM grid LEFT JOIN cells USING (signup_timing, membership)
