-- uses: kept_orders
SELECT 'labelled' AS dataset, * FROM kept_orders
UNION ALL BY NAME
SELECT 'unlabelled' AS dataset, * FROM unlabelled_orders
