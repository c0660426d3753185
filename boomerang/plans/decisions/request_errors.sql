-- uses: parse_requests
WITH ranges AS (
    SELECT *, map_entries(MAP {
        'order_id': true, 'order_placed_at': true, 'customer_id': true, 'sku': true, 'sales_channel': true,
        'payment_mode': true,
        'discount_pct': discount_pct BETWEEN 0 AND 90,
        'qty': qty BETWEEN 1 AND 20,
        'order_value_inr': order_value_inr > 0,
        'promised_delivery_days': promised_delivery_days BETWEEN 1 AND 30,
        'delivery_pincode': regexp_full_match(delivery_pincode, '[\s\v\x85\pZ]*\d{6}[\s\v\x85\pZ]*'),
        'is_gift': regexp_full_match(is_gift, '[\s\v\x85\pZ]*[YN][\s\v\x85\pZ]*'),
        'customer_prior_orders': customer_prior_orders >= 0,
        'customer_prior_returns': customer_prior_returns >= 0
    }) AS in_range
    FROM parse_requests
), coded AS (
    SELECT *, ['missing:' || field FOR field IN split(missing_fields, ',') IF field != ''] || [
        if(list_contains(split(invalid_fields, ','), field.key), 'invalid:', 'range:') || field.key
        FOR field IN in_range IF list_contains(split(invalid_fields, ','), field.key) OR NOT field.value
    ] AS codes
    FROM ranges
), judged AS (
    SELECT request_id, CASE
        WHEN NOT well_formed THEN 'malformed'
        WHEN len(codes) > 0 THEN array_to_string(codes, ',')
        WHEN customer_prior_returns > customer_prior_orders THEN 'returns_exceed_orders'
        WHEN customer_id NOT IN (SELECT customer_id FROM customer_accounts) THEN 'unknown_customer'
        WHEN sku NOT IN (SELECT sku FROM product_catalog) THEN 'unknown_sku'
        ELSE ''
    END AS errors
    FROM coded
)
SELECT request_id, if(errors = '', 'accepted', 'rejected') AS status, errors FROM judged
