-- uses: all_orders
SELECT pincode_kind,
    count(returned) AS labelled_count,
    count(returned) / nullif((SELECT count(*) FROM labelled_orders), 0) AS labelled_share,
    count(*) FILTER (returned = 1) AS return_count,
    coalesce(avg(returned), 0) AS return_rate,
    count(*) FILTER (dataset = 'unlabelled') AS unlabelled_count,
    unlabelled_count / nullif((SELECT count(*) FROM unlabelled_orders), 0) AS unlabelled_share
FROM (SELECT unnest(['placeholder', 'other']) AS pincode_kind)
LEFT JOIN all_orders ON pincode_kind = if(delivery_pincode = '000000', 'placeholder', 'other')
GROUP BY pincode_kind
