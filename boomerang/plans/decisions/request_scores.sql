-- uses: request_errors
WITH valid AS (
    SELECT *, order_value_inr / if(strftime(order_placed_at, '%Y-%m') = '2025-10', 100, 1) AS amount
    FROM parse_requests JOIN request_errors USING (request_id)
    JOIN (FROM customer_accounts WHERE COLUMNS(*) IS NOT NULL) USING (customer_id)
    JOIN (FROM product_catalog WHERE COLUMNS(* EXCLUDE (model_name)) IS NOT NULL) USING (sku)
    WHERE status = 'accepted'
), numbers AS (
    SELECT request_id, promised_delivery_days, qty, discount_pct, warranty_months, list_price_inr,
        customer_prior_orders, customer_prior_returns,
        round_even(amount * 100, 0) / 100 AS order_value_inr_fixed,
        round_even(amount / qty * 1e4, 0) / 1e4 AS price_per_unit,
        contains(delivery_pincode, '000000')::INT AS missing_address,
        round_even((customer_prior_returns + 0.55e0) / (customer_prior_orders + 5e0) * 1e6, 0) / 1e6
            AS smoothed_customer_return_rate,
        order_placed_at::DATE - launch_date AS days_since_launch, month(order_placed_at) AS order_month,
        isodow(order_placed_at) - 1 AS order_weekday, hour(order_placed_at) AS order_hour
    FROM valid
), texts AS (
    SELECT request_id, payment_mode, sales_channel, family, regexp_extract(is_gift, '[YN]') AS is_gift, shield_member,
        state, city
    FROM valid
), parts AS (
    SELECT request_id, coef * (value - center) / spread AS part
    FROM (UNPIVOT numbers ON COLUMNS(* EXCLUDE (request_id)) INTO NAME feature VALUE value)
    JOIN model_terms USING (feature)
    UNION ALL
    SELECT request_id, coef
    FROM (UNPIVOT texts ON COLUMNS(* EXCLUDE (request_id)) INTO NAME feature VALUE category)
    JOIN model_terms USING (feature, category)
), probabilities AS (
    SELECT request_id,
        1 / (1 + exp(-sum(part) - (SELECT coalesce(sum(coef), 0) FROM model_terms WHERE feature = 'intercept'))) AS p
    FROM parts GROUP BY request_id
)
SELECT request_id, p, round_even(p * 1e6, 0) / 1e6 AS score FROM probabilities
