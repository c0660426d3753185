-- uses: numeric_feature_values, text_feature_values
SELECT feature || '=' || category AS term, feature, category,
    (row_number() OVER (PARTITION BY feature ORDER BY category) - 1)::INT AS category_index,
    NULL::DOUBLE AS center, NULL::DOUBLE AS spread, count(*) AS row_count
FROM text_feature_values WHERE dataset = 'labelled' GROUP BY feature, category
UNION ALL
SELECT feature, feature, NULL, NULL, avg(value), if(min(value) = max(value), 1, stddev_pop(value)), count(value)
FROM (
    SELECT column_name AS feature FROM (DESCRIBE prepare_features)
    WHERE column_type IN ('INTEGER', 'DOUBLE')
        AND feature NOT IN ('returned', 'customer_age_days', 'signup_after_order')
)
LEFT JOIN (FROM numeric_feature_values WHERE dataset = 'labelled') USING (feature)
GROUP BY feature
