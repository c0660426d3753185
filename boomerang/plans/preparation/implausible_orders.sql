-- uses: kept_and_unlabelled
SELECT * FROM (
    SELECT dataset,
        unnest([
            if(order_placed_at::DATE < signup_date, 'before_signup', NULL),
            if(order_placed_at::DATE < launch_date, 'before_launch', NULL),
            if(discount_pct > 50, 'discount_pct', NULL),
            if(qty > 5, 'qty', NULL)
        ]) AS check_name,
        order_id, order_placed_at, customer_id, sku, signup_date, launch_date, qty, discount_pct,
        if(strftime(order_placed_at, '%Y-%m') = '2025-10',
            round_even(order_value_inr / 100 * 100, 0) / 100, order_value_inr) AS order_value_inr_fixed,
        returned
    FROM kept_and_unlabelled
    LEFT JOIN customer_accounts USING (customer_id)
    LEFT JOIN product_catalog USING (sku)
) WHERE check_name IS NOT NULL
