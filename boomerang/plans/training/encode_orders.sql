-- uses: fit_encoders
WITH numbers AS (
    SELECT order_id, map(list(feature), list((value - center) / spread)) AS z
    FROM numeric_feature_values JOIN fit_encoders USING (feature)
    WHERE dataset = 'unlabelled' GROUP BY order_id
), per_feature AS (
    SELECT order_id, feature, max(if(own.category = known.category, category_index, -1)) AS idx,
        string_agg((own.category = known.category)::INT, '' ORDER BY category_index) AS indicators
    FROM text_feature_values own JOIN fit_encoders known USING (feature)
    WHERE dataset = 'unlabelled' GROUP BY ALL
), texts AS (
    SELECT order_id, map(list(feature), list(idx)) AS idx, string_agg(indicators, '' ORDER BY list_position(
        ['payment_mode', 'sales_channel', 'family', 'is_gift', 'shield_member', 'state', 'city'], feature
    )) AS indicators
    FROM per_feature GROUP BY order_id
)
SELECT order_id,
    z['promised_delivery_days'] AS z_promised_delivery_days, z['qty'] AS z_qty, z['discount_pct'] AS z_discount_pct,
    z['warranty_months'] AS z_warranty_months, z['order_value_inr_fixed'] AS z_order_value_inr_fixed,
    z['list_price_inr'] AS z_list_price_inr, z['price_per_unit'] AS z_price_per_unit,
    z['missing_address'] AS z_missing_address, z['customer_prior_orders'] AS z_customer_prior_orders,
    z['customer_prior_returns'] AS z_customer_prior_returns,
    z['smoothed_customer_return_rate'] AS z_smoothed_customer_return_rate,
    z['days_since_launch'] AS z_days_since_launch, z['order_month'] AS z_order_month,
    z['order_weekday'] AS z_order_weekday, z['order_hour'] AS z_order_hour,
    idx['payment_mode'] AS idx_payment_mode, idx['sales_channel'] AS idx_sales_channel, idx['family'] AS idx_family,
    idx['is_gift'] AS idx_is_gift, idx['shield_member'] AS idx_shield_member, idx['state'] AS idx_state,
    idx['city'] AS idx_city, indicators
FROM numbers JOIN texts USING (order_id)
