-- uses: datasets, kept_and_unlabelled
WITH checked AS (
    SELECT dataset, check_name, order_placed_at, if(check_name = 'before_signup', signup_date, launch_date) AS earliest
    FROM (SELECT dataset, unnest(['before_signup', 'before_launch']) AS check_name FROM datasets)
    LEFT JOIN kept_and_unlabelled USING (dataset)
    LEFT JOIN customer_accounts USING (customer_id)
    LEFT JOIN product_catalog USING (sku)
)
SELECT dataset, check_name, count(order_placed_at) AS order_count, count(earliest) AS checked_count,
    count(*) FILTER (order_placed_at::DATE < earliest) AS violation_count
FROM checked GROUP BY ALL
