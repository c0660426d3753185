-- uses: numeric_feature_values, text_feature_values
WITH parts AS (
    SELECT dataset, order_id, feature, coef * (value - center) / spread AS part
    FROM numeric_feature_values LEFT JOIN model_terms USING (feature)
    UNION ALL
    SELECT dataset, order_id, feature, coef FROM text_feature_values LEFT JOIN model_terms USING (feature, category)
), grouped AS (
    SELECT order_id, coalesce(part, 0) AS part, CASE
        WHEN feature = 'payment_mode' THEN 'payment'
        WHEN feature = 'shield_member' THEN 'membership'
        WHEN feature LIKE '%customer%' THEN 'history'
        WHEN feature = 'promised_delivery_days' THEN 'delivery'
        WHEN feature = 'discount_pct' THEN 'discount'
        WHEN feature = 'family' THEN 'family'
        WHEN feature = 'sales_channel' THEN 'channel'
        WHEN feature = 'is_gift' THEN 'gift'
        WHEN feature IN ('list_price_inr', 'price_per_unit', 'order_value_inr_fixed') THEN 'price'
    END AS name
    FROM parts WHERE dataset = 'unlabelled'
)
SELECT order_id, sum(part) FILTER (name = 'payment') AS payment, sum(part) FILTER (name = 'membership') AS membership,
    sum(part) FILTER (name = 'history') AS history, sum(part) FILTER (name = 'delivery') AS delivery,
    sum(part) FILTER (name = 'discount') AS discount, sum(part) FILTER (name = 'family') AS family,
    sum(part) FILTER (name = 'channel') AS channel, sum(part) FILTER (name = 'gift') AS gift,
    sum(part) FILTER (name = 'price') AS price, sum(part) FILTER (name IS NULL) AS ungrouped,
    sum(part) + (SELECT coalesce(sum(coef), 0) FROM model_terms WHERE feature = 'intercept') AS log_odds
FROM grouped GROUP BY order_id
