WITH repeated AS (SELECT * FROM labelled_orders QUALIFY count(*) OVER (PARTITION BY order_id) > 1)
SELECT false AS is_total, source, count(*) AS repeated_rows, count(DISTINCT order_id) AS repeated_ids
FROM repeated GROUP BY source
UNION ALL
SELECT true, 'all', count(*), count(DISTINCT order_id) FROM repeated
