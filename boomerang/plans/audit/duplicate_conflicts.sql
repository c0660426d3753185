WITH compared AS (
    SELECT order_id, count(*) AS copies, string_agg(DISTINCT source, ',' ORDER BY source) AS sources,
        if(count(DISTINCT [COLUMNS(* EXCLUDE (order_id, source))]) > 1,
           any_value(alias(COLUMNS(* EXCLUDE (order_id, source)))), NULL) AS 'differs_\0',
        count(DISTINCT order_value_inr) > 1 AS value_conflict,
        count(DISTINCT returned) > 1 AS label_conflict
    FROM labelled_orders GROUP BY order_id HAVING copies > 1
)
SELECT order_id, copies, sources, concat_ws(',', *COLUMNS('differs_')) AS differing_columns,
    list_count([*COLUMNS('differs_')])::INT AS differing_count, value_conflict, label_conflict
FROM compared
