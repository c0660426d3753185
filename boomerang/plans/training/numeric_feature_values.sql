-- uses: prepare_features
SELECT dataset, order_id, feature, value::DOUBLE AS value FROM prepare_features
UNPIVOT (value FOR feature IN (
    promised_delivery_days, qty, discount_pct, warranty_months, order_value_inr_fixed, list_price_inr, price_per_unit,
    missing_address, customer_prior_orders, customer_prior_returns, smoothed_customer_return_rate, days_since_launch,
    order_month, order_weekday, order_hour
))
