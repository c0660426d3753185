-- uses: kept_and_unlabelled
SELECT min_prior_returns, count(returned) AS labelled_count, count(*) FILTER (returned = 1) AS return_count,
    coalesce(avg(returned), 0) AS return_rate, count(*) FILTER (dataset = 'unlabelled') AS unlabelled_count,
    unlabelled_count / nullif((SELECT count(*) FROM unlabelled_orders), 0) AS unlabelled_share
FROM (SELECT unnest([3, 4]) AS min_prior_returns)
LEFT JOIN kept_and_unlabelled ON customer_prior_returns >= min_prior_returns
GROUP BY min_prior_returns
