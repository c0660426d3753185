-- uses: kept_orders
WITH staged AS (
    SELECT 'raw' AS stage, returned FROM labelled_orders
    UNION ALL SELECT 'kept', returned FROM kept_orders
    UNION ALL SELECT 'dropped', returned FROM (FROM labelled_orders EXCEPT ALL FROM kept_orders)
)
SELECT stage, count(returned) AS order_count, count(*) FILTER (returned = 1) AS return_count,
    avg(returned) AS return_rate
FROM (SELECT unnest(['raw', 'kept', 'dropped']) AS stage) LEFT JOIN staged USING (stage)
GROUP BY stage
