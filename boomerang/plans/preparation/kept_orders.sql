SELECT * FROM labelled_orders
QUALIFY source = 'crm' OR count(*) OVER (PARTITION BY order_id) = 1
