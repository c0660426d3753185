WITH filled AS (
    SELECT 'labelled' AS dataset, count(*) AS row_count, count(COLUMNS(*)) FROM labelled_orders
    UNION ALL BY NAME
    SELECT 'unlabelled' AS dataset, count(*) AS row_count, count(COLUMNS(*)) FROM unlabelled_orders
)
SELECT dataset, column_name, row_count, row_count - filled_count AS null_count,
    null_count / nullif(row_count, 0) AS null_share
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (dataset, row_count)) INTO NAME column_name VALUE filled_count)
