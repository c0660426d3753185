-- uses: all_orders
SELECT * FROM (
    SELECT dataset, order_id, source, customer_id, sku,
        customer_id NOT IN (SELECT customer_id FROM customer_accounts) AS unknown_customer,
        sku NOT IN (SELECT sku FROM product_catalog) AS unknown_sku
    FROM all_orders
)
WHERE unknown_customer OR unknown_sku
