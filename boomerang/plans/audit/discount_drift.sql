-- uses: datasets, all_orders
SELECT dataset, count(discount_pct) AS value_count, avg(discount_pct) AS mean_discount,
    stddev_samp(discount_pct) AS std_discount, min(discount_pct) AS min_discount,
    quantile_cont(discount_pct, 0.25) AS p25, quantile_cont(discount_pct, 0.5) AS p50,
    quantile_cont(discount_pct, 0.75) AS p75, max(discount_pct) AS max_discount
FROM datasets LEFT JOIN all_orders USING (dataset)
GROUP BY dataset
