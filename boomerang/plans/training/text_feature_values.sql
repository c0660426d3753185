-- uses: prepare_features
SELECT dataset, order_id, feature, category FROM prepare_features
UNPIVOT (category FOR feature IN (payment_mode, sales_channel, family, is_gift, shield_member, state, city))
