-- uses: all_orders
WITH states AS (
    SELECT dataset, returned, unnest(['last_service_event_type', 'pickup_scheduled_at']) AS column_name,
        unnest([last_service_event_type IS NOT NULL, pickup_scheduled_at IS NOT NULL]) AS is_filled
    FROM all_orders
), wanted AS (
    SELECT column_name, unnest([true, false]) AS is_filled
    FROM (SELECT unnest(['last_service_event_type', 'pickup_scheduled_at']) AS column_name)
)
SELECT column_name, is_filled,
    count(returned) AS labelled_count,
    count(returned) / nullif((SELECT count(*) FROM labelled_orders), 0) AS labelled_share,
    count(*) FILTER (returned = 1) AS return_count,
    coalesce(avg(returned), 0) AS return_rate,
    count(*) FILTER (dataset = 'unlabelled') AS unlabelled_count,
    unlabelled_count / nullif((SELECT count(*) FROM unlabelled_orders), 0) AS unlabelled_share
FROM wanted LEFT JOIN states USING (column_name, is_filled)
GROUP BY column_name, is_filled
