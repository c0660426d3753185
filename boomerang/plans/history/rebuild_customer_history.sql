-- uses: kept_and_unlabelled
WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no,
        if(regexp_full_match(pickup_scheduled_at, '\d{4}-\d\d-\d\d \d\d:\d\d') AND pickup_scheduled_at >= '0001',
           try_strptime(pickup_scheduled_at, '%Y-%m-%d %H:%M'), NULL) AS pickup
    FROM kept_and_unlabelled
), known AS (
    SELECT own.row_no, count(DISTINCT earlier.order_id) AS known_orders,
        count(DISTINCT earlier.order_id) FILTER (earlier.returned = 1 AND earlier.pickup < own.order_placed_at)
            AS known_returns
    FROM numbered AS own
    LEFT JOIN numbered AS earlier ON earlier.customer_id = own.customer_id
        AND earlier.order_id != own.order_id AND earlier.order_placed_at < own.order_placed_at
    GROUP BY own.row_no
)
SELECT dataset, order_id, order_placed_at, customer_id, customer_prior_orders, customer_prior_returns,
    known_orders, known_returns, (known_returns + 0.55e0) / (known_orders + 5) AS known_return_rate
FROM numbered JOIN known USING (row_no)
