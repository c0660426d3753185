SELECT 'labelled' AS dataset, * FROM labelled_orders
UNION ALL BY NAME
SELECT 'unlabelled' AS dataset, * FROM unlabelled_orders
