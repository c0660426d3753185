WITH split AS (
    SELECT line_id, [
        nullif(if(regexp_full_match(field, '"([^"]|"")*"'), replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS f
    FROM order_export_lines
    WHERE line_text != '' AND NOT starts_with(line_text, 'order_id,')
), checked AS (
    SELECT line_id, f,
        len(f) = 19 AND list_count([f[1], f[3], f[4], f[18]]) = 4 AND f[19] IN ('0', '1')
        AND strftime(try_strptime(f[2], '%Y-%m-%d %H:%M'), '%Y-%m-%d %H:%M') = f[2]
        AND list_bool_and([x IS NULL OR isfinite(try_cast(x AS DOUBLE)) IS TRUE FOR x IN [f[7], f[9]]])
        AND list_bool_and([
            x IS NULL OR regexp_full_match(x, '\s*[+-]?\d+\s*') AND try_cast(x AS INT) IS NOT NULL
            FOR x IN [f[8], f[10], f[13], f[14]]
        ]) AS is_good
    FROM split
)
SELECT line_id, if(is_good, 'accepted', 'rejected') AS status,
    g[1] AS order_id, g[2]::TIMESTAMP AS order_placed_at, g[3] AS customer_id, g[4] AS sku, g[5] AS sales_channel,
    g[6] AS payment_mode, g[7]::DOUBLE AS discount_pct, g[8]::INT AS qty, g[9]::DOUBLE AS order_value_inr,
    g[10]::INT AS promised_delivery_days, g[11] AS delivery_pincode, g[12] AS is_gift,
    g[13]::INT AS customer_prior_orders, g[14]::INT AS customer_prior_returns, g[15] AS delivery_note,
    g[16] AS last_service_event_type, g[17] AS pickup_scheduled_at, g[18] AS source, g[19]::INT AS returned
FROM (SELECT line_id, is_good, if(is_good, f, NULL) AS g FROM checked)
