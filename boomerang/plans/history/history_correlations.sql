-- uses: kept_orders
WITH history AS (
    SELECT if(order_placed_at < '2026-04-01', 'fit', 'validation') AS split_name, returned,
        customer_prior_orders::DOUBLE AS customer_prior_orders,
        customer_prior_returns::DOUBLE AS customer_prior_returns,
        (customer_prior_returns + 0.55e0) / nullif(customer_prior_orders + 5e0, 0) AS smoothed_customer_return_rate
    FROM kept_orders WHERE order_placed_at < '2026-07-01'
), ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY split_name, feature ORDER BY value)
            + (count(*) OVER (PARTITION BY split_name, feature, value) - 1) / 2 AS value_rank,
        rank() OVER (PARTITION BY split_name, feature ORDER BY returned)
            + (count(*) OVER (PARTITION BY split_name, feature, returned) - 1) / 2 AS label_rank
    FROM (UNPIVOT history ON COLUMNS('customer') INTO NAME feature VALUE value)
), wanted AS (
    SELECT split_name,
        unnest(['customer_prior_orders', 'customer_prior_returns', 'smoothed_customer_return_rate']) AS feature
    FROM (SELECT unnest(['fit', 'validation']) AS split_name)
)
SELECT split_name, feature, count(value) AS pair_count, nullif(corr(value, returned), 'nan') AS pearson,
    nullif(corr(value_rank, label_rank), 'nan') AS spearman
FROM wanted LEFT JOIN ranked USING (split_name, feature)
GROUP BY split_name, feature
