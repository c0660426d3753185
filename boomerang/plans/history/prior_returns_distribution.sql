-- uses: datasets, kept_and_unlabelled
SELECT dataset, prior_returns,
    count(*) FILTER (prior_returns = if(customer_prior_returns >= 6, '6+', customer_prior_returns::TEXT))
        AS order_count,
    order_count / nullif(count(order_id), 0) AS order_share
FROM (SELECT dataset, unnest(['0', '1', '2', '3', '4', '5', '6+']) AS prior_returns FROM datasets)
LEFT JOIN kept_and_unlabelled USING (dataset)
GROUP BY dataset, prior_returns
