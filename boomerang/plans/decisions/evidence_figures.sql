-- uses: build_reason_stats
WITH stripped AS (
    SELECT order_id, customer_prior_returns AS prior_returns, promised_delivery_days AS days, discount_pct,
        list_price_inr AS price,
        regexp_replace(COLUMNS(['payment_mode', 'shield_member', 'family', 'sales_channel', 'is_gift']),
                       '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'),
        (SELECT list([reason_group, cohort]) FROM build_reason_stats) AS known
    FROM prepare_features WHERE dataset = 'unlabelled'
), picked AS (
    SELECT order_id, unnest([
        CASE WHEN payment_mode = 'cod' THEN ['payment', 'cod', 'prepaid_all']
             WHEN list_contains(known, ['payment', payment_mode]) THEN ['payment', payment_mode, 'cod']
             ELSE ['payment', 'prepaid_all', 'cod'] END,
        if(upper(shield_member) = 'Y', ['membership', 'Y', 'N'], ['membership', 'N', 'Y']),
        ['history', if(prior_returns IN (0, 1, 2), prior_returns::TEXT, '3+'), if(prior_returns = 0, '1+', '0')],
        CASE WHEN days > 5 THEN ['delivery', 'long', 'short'] WHEN days < 5 THEN ['delivery', 'short', 'long']
             ELSE ['delivery', 'mid', 'all'] END,
        if(discount_pct >= 15, ['discount', 'high', 'low'], ['discount', 'low', 'high']),
        ['family', family, if(list_contains(known, ['family', family]), 'others', 'all')],
        ['channel', sales_channel, if(list_contains(known, ['channel', sales_channel]), 'others', 'all')],
        if(upper(is_gift) IN ('Y', '1', 'TRUE'), ['gift', 'gift', 'nongift'], ['gift', 'nongift', 'gift']),
        CASE WHEN price >= 15000 THEN ['price', 'high', 'not_high'] WHEN price <= 4000 THEN ['price', 'low', 'not_low']
             ELSE ['price', 'mid', 'all'] END
    ]) AS pick
    FROM stripped
)
SELECT order_id, pick[1] AS reason_group, pick[2] AS cohort, pick[3] AS compared_with,
    coalesce(own.order_count, 0) AS cohort_count,
    if(pick[1] IN ('family', 'channel') AND pick[3] = 'all', other.return_rate, own.return_rate) AS cohort_rate,
    if(pick[3] = 'others', own.other_count, coalesce(other.order_count, 0)) AS compared_count,
    if(pick[3] = 'others', own.other_rate, other.return_rate) AS compared_rate
FROM picked
LEFT JOIN build_reason_stats own ON own.reason_group = pick[1] AND own.cohort = pick[2]
LEFT JOIN build_reason_stats other
    ON other.reason_group = if(pick[3] = 'all', 'overall', pick[1]) AND other.cohort = pick[3]
