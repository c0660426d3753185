-- uses: prepare_features
WITH seen AS (
    SELECT feature, value, bool_or(dataset = 'labelled') AS trained, bool_or(dataset = 'unlabelled') AS scored
    FROM prepare_features
    UNPIVOT (value FOR feature IN (payment_mode, sales_channel, family, is_gift, shield_member, state, city))
    GROUP BY ALL
)
SELECT feature, count(*) FILTER (trained) AS labelled_values, count(*) FILTER (scored) AS unlabelled_values,
    count(*) FILTER (NOT trained) AS unseen_count,
    coalesce(list(value ORDER BY value) FILTER (NOT trained), []) AS unseen_values
FROM (
    SELECT unnest(['payment_mode', 'sales_channel', 'family', 'is_gift', 'shield_member', 'state', 'city']) AS feature
)
LEFT JOIN seen USING (feature)
GROUP BY feature
