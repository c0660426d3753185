-- uses: orders_with_features
WITH gaps AS (
    SELECT dataset, order_id, order_placed_at, customer_id, sku, source, qty,
        if(COLUMNS(* EXCLUDE (returned)) IS NULL, alias(COLUMNS(* EXCLUDE (returned))), NULL) AS 'lacks_\0'
    FROM orders_with_features
)
SELECT dataset, order_id, order_placed_at, customer_id, sku, source,
    CASE WHEN customer_id NOT IN (SELECT customer_id FROM customer_accounts) THEN 'unknown_customer'
         WHEN sku NOT IN (SELECT sku FROM product_catalog) THEN 'unknown_sku'
         WHEN qty = 0 THEN 'zero_quantity' ELSE 'missing_input' END AS reason,
    concat_ws(',', *COLUMNS('lacks_')) AS null_features
FROM gaps WHERE null_features != ''
