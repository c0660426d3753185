-- uses: kept_orders, ingest_order_exports
WITH winners AS (
    SELECT * EXCLUDE (line_id, status) FROM ingest_order_exports WHERE status = 'accepted'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY source = 'crm' DESC, line_id DESC) = 1
), applied AS (
    SELECT * FROM winners
    WHERE source = 'crm' OR order_id NOT IN (SELECT order_id FROM kept_orders WHERE source = 'crm')
)
SELECT *, 'unchanged' AS merge_action FROM kept_orders ANTI JOIN applied USING (order_id)
UNION ALL
SELECT *, if(order_id IN (SELECT order_id FROM kept_orders), 'replaced', 'inserted') FROM applied
