WITH bodies AS (
    -- DuckDB also accepts NaN, Infinity and trailing commas, which are looked for outside of strings.
    SELECT request_id, CASE
        WHEN NOT json_valid(body) THEN NULL
        WHEN regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[}\]]') THEN NULL
        WHEN json_type(body) = 'OBJECT' THEN body
    END AS object
    FROM scoring_requests
), sent AS (
    SELECT request_id, key AS field, arg_max(type, id) AS json_kind, arg_max([value ->> '$'], id)[1] AS raw
    FROM bodies, json_each(object) GROUP BY ALL
), declared AS (
    SELECT request_id, unnest(range(14)) AS place,
        unnest(['order_id', 'order_placed_at', 'customer_id', 'sku', 'sales_channel', 'payment_mode', 'discount_pct',
                'qty', 'order_value_inr', 'promised_delivery_days', 'delivery_pincode', 'is_gift',
                'customer_prior_orders', 'customer_prior_returns']) AS field,
        unnest(['text', 'time', 'text', 'text', 'text', 'text', 'real', 'whole', 'real', 'whole', 'text', 'text',
                'whole', 'whole']) AS kind
    FROM bodies WHERE object IS NOT NULL
), checked AS (
    SELECT *,
        if(regexp_full_match(raw, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*'), try_cast(raw AS DOUBLE), NULL)
            AS number,
        coalesce(CASE kind
            WHEN 'text' THEN json_kind = 'VARCHAR' OR field = 'order_id' AND raw IS NULL
            WHEN 'time' THEN strftime(try_strptime(raw, '%Y-%m-%d %H:%M'), '%Y-%m-%d %H:%M') = raw
            WHEN 'real' THEN isfinite(number)
            ELSE number = floor(number) AND try_cast(number AS INT) IS NOT NULL
        END, false) AS is_good
    FROM declared LEFT JOIN sent USING (request_id, field)
), gathered AS (
    SELECT request_id, map(list(field), list(if(is_good, raw, NULL))) AS f,
        coalesce(string_agg(field, ',' ORDER BY place) FILTER (NOT is_good AND json_kind ISNULL), '') AS missing_fields,
        coalesce(string_agg(field, ',' ORDER BY place) FILTER (NOT is_good AND json_kind NOTNULL), '') AS invalid_fields
    FROM checked GROUP BY request_id
)
SELECT request_id, object IS NOT NULL AS well_formed, f['order_id'] AS order_id,
    f['order_placed_at']::TIMESTAMP AS order_placed_at, f['customer_id'] AS customer_id, f['sku'] AS sku,
    f['sales_channel'] AS sales_channel, f['payment_mode'] AS payment_mode, f['discount_pct']::DOUBLE AS discount_pct,
    f['qty']::DOUBLE::INT AS qty, f['order_value_inr']::DOUBLE AS order_value_inr,
    f['promised_delivery_days']::DOUBLE::INT AS promised_delivery_days, f['delivery_pincode'] AS delivery_pincode,
    f['is_gift'] AS is_gift, f['customer_prior_orders']::DOUBLE::INT AS customer_prior_orders,
    f['customer_prior_returns']::DOUBLE::INT AS customer_prior_returns, missing_fields, invalid_fields
FROM bodies LEFT JOIN gathered USING (request_id)
