SELECT * FROM labelled_orders
WHERE order_id IN (SELECT order_id FROM labelled_orders GROUP BY ALL HAVING count(*) > 1 ORDER BY order_id LIMIT 5)
