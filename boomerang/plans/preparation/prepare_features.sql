-- uses: orders_with_features
SELECT * FROM (SELECT * EXCLUDE (customer_id, sku, source) FROM orders_with_features)
WHERE COLUMNS(* EXCLUDE (returned)) IS NOT NULL
