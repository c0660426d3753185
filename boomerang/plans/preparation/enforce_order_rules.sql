-- uses: all_orders, datasets
WITH orders AS (
    SELECT *, true AS is_order,
        dataset = 'unlabelled' OR source = 'crm' OR count(*) OVER (PARTITION BY dataset, order_id) = 1 AS is_kept
    FROM all_orders
    UNION ALL BY NAME SELECT dataset, false AS is_order FROM datasets
), tested AS (
    SELECT dataset, is_order,
        is_kept AND qty != 0 AND customer_prior_orders != -5 AND (
            sales_channel || payment_mode || discount_pct || order_value_inr || promised_delivery_days || is_gift
            || customer_prior_returns || city || state || signup_date || shield_member
            || family || list_price_inr || warranty_months || launch_date
        ) IS NOT NULL AS is_modelled,
        map_entries(MAP {
            'missing:sales_channel': sales_channel IS NULL,
            'missing:payment_mode': payment_mode IS NULL,
            'missing:discount_pct': discount_pct IS NULL,
            'missing:qty': qty IS NULL,
            'missing:order_value_inr': order_value_inr IS NULL,
            'missing:promised_delivery_days': promised_delivery_days IS NULL,
            'missing:delivery_pincode': delivery_pincode IS NULL,
            'missing:is_gift': is_gift IS NULL,
            'missing:customer_prior_orders': customer_prior_orders IS NULL,
            'missing:customer_prior_returns': customer_prior_returns IS NULL,
            'range:discount_pct': discount_pct < 0 OR discount_pct > 90,
            'range:qty': qty < 1 OR qty > 20,
            'range:order_value_inr': order_value_inr <= 0,
            'range:promised_delivery_days': promised_delivery_days < 1 OR promised_delivery_days > 30,
            'range:delivery_pincode': NOT regexp_full_match(delivery_pincode, '[\s\v\x85\pZ]*\d{6}[\s\v\x85\pZ]*'),
            'range:is_gift': NOT regexp_full_match(is_gift, '[\s\v\x85\pZ]*[YN][\s\v\x85\pZ]*'),
            'range:customer_prior_orders': customer_prior_orders < 0,
            'range:customer_prior_returns': customer_prior_returns < 0,
            'returns_exceed_orders': customer_prior_returns > customer_prior_orders,
            'unknown_customer': customer_accounts.customer_id IS NULL,
            'unknown_sku': product_catalog.sku IS NULL
        }) AS outcomes,
        len([outcome FOR outcome IN outcomes IF outcome.value]) AS n_failed
    FROM orders LEFT JOIN customer_accounts USING (customer_id) LEFT JOIN product_catalog USING (sku)
)
SELECT dataset, outcome.key AS rule_name, count(*) FILTER (is_order) AS checked_rows,
    count(*) FILTER (is_order AND outcome.value) AS failed_rows,
    count(*) FILTER (is_order AND outcome.value AND n_failed = 1) AS sole_rows,
    count(*) FILTER (is_modelled AND outcome.value) AS modelled_rows
FROM (SELECT * EXCLUDE (outcomes), unnest(outcomes || [{'key': 'any', 'value': n_failed > 0}]) AS outcome FROM tested)
GROUP BY ALL
