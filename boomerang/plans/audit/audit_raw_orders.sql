-- uses: datasets, all_orders
SELECT dataset || '_orders' AS table_name,
    count(order_id) AS row_count,
    if(dataset = 'labelled', 19, 18) AS column_count,
    min(order_placed_at) AS first_placed_at,
    max(order_placed_at) AS last_placed_at,
    count(*) FILTER (copies > 1) AS repeated_key_rows,
    count(*) FILTER (delivery_pincode = '000000') AS missing_address_rows,
    count(pickup_scheduled_at) AS pickup_rows,
    count(*) FILTER (customer_prior_returns > customer_prior_orders) AS history_violations,
    history_violations / nullif(row_count, 0) AS history_violation_rate,
    history_violations = 0 AS history_ok,
    if(dataset = 'labelled', count(*) FILTER (returned = 1), NULL) AS return_count,
    avg(returned) AS return_rate,
    avg(1 - returned) AS never_returned_accuracy
FROM datasets
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY dataset, order_id) AS copies FROM all_orders) USING (dataset)
GROUP BY dataset
UNION ALL BY NAME
SELECT 'customer_accounts' AS table_name, count(*) AS row_count, 5 AS column_count FROM customer_accounts
UNION ALL BY NAME
SELECT 'product_catalog' AS table_name, count(*) AS row_count, 6 AS column_count FROM product_catalog
