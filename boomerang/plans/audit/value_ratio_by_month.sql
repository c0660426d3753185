-- uses: all_orders
WITH ratios AS (
    SELECT dataset, strftime(order_placed_at, '%Y-%m') AS period,
        order_value_inr / nullif(list_price_inr * qty * (1 - discount_pct / 100), 0) AS ratio
    FROM all_orders LEFT JOIN product_catalog USING (sku)
)
SELECT dataset, period, count(ratio) AS ratio_count,
    round_even(avg(ratio) * 1e4, 0) / 1e4 AS mean_ratio,
    round_even(median(ratio) * 1e4, 0) / 1e4 AS median_ratio,
    round_even(min(ratio) * 1e4, 0) / 1e4 AS min_ratio,
    round_even(max(ratio) * 1e4, 0) / 1e4 AS max_ratio,
    round_even(stddev_samp(ratio) * 1e4, 0) / 1e4 AS std_ratio
FROM (
    FROM ratios
    UNION ALL SELECT dataset, 'other_months', ratio FROM ratios WHERE dataset = 'labelled' AND period != '2025-10'
    UNION ALL SELECT 'labelled', 'other_months', NULL
)
GROUP BY dataset, period
