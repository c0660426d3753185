-- uses: kept_and_unlabelled
WITH valued AS (
    SELECT *,
        if(strftime(order_placed_at, '%Y-%m') = '2025-10',
           round_even(order_value_inr / 100 * 100, 0) / 100, order_value_inr) AS amount,
        order_placed_at::DATE - signup_date AS age
    FROM kept_and_unlabelled LEFT JOIN customer_accounts USING (customer_id) LEFT JOIN product_catalog USING (sku)
)
SELECT dataset, order_id, order_placed_at, payment_mode, sales_channel, family, is_gift,
    promised_delivery_days, qty, discount_pct, warranty_months, shield_member, state, city,
    round_even(amount * 100, 0) / 100 AS order_value_inr_fixed,
    list_price_inr,
    round_even(amount / nullif(qty, 0) * 1e4, 0) / 1e4 AS price_per_unit,
    coalesce(regexp_full_match(delivery_pincode, '[\s\v\x85\pZ]*000000[\s\v\x85\pZ]*'), false)::INT
        AS missing_address,
    customer_prior_orders, customer_prior_returns,
    round_even((customer_prior_returns + 0.55e0) / nullif(customer_prior_orders + 5e0, 0) * 1e6, 0) / 1e6
        AS smoothed_customer_return_rate,
    (age < 0)::INT AS signup_after_order,
    if(age < 0, 0, age)::INT AS customer_age_days,
    (order_placed_at::DATE - launch_date)::INT AS days_since_launch,
    month(order_placed_at)::INT AS order_month,
    (isodow(order_placed_at) - 1)::INT AS order_weekday,
    hour(order_placed_at)::INT AS order_hour,
    returned, customer_id, sku, source
FROM valued
