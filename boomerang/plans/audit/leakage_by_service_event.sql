-- uses: all_orders
SELECT coalesce(last_service_event_type, '<NULL>') AS event_type, count(returned) AS labelled_count,
    count(*) FILTER (returned = 1) AS return_count, coalesce(avg(returned), 0) AS return_rate,
    count(*) FILTER (dataset = 'unlabelled') AS unlabelled_count
FROM all_orders GROUP BY event_type
