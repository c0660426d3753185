-- uses: datasets, kept_and_unlabelled
SELECT dataset, column_name, upper_limit,
    count(*) FILTER (if(column_name = 'qty', qty, discount_pct) > upper_limit) AS above_count,
    max(if(column_name = 'qty', qty, discount_pct)) AS max_value
FROM (SELECT dataset, unnest(['discount_pct', 'qty']) AS column_name, unnest([50e0, 5e0]) AS upper_limit FROM datasets)
LEFT JOIN kept_and_unlabelled USING (dataset)
GROUP BY dataset, column_name, upper_limit
