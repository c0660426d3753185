WITH faults AS (
    SELECT count(*) AS prediction_rows,
        (SELECT count(*) FROM expected_keys) AS expected_rows,
        (SELECT count(*) FROM (SELECT 1 FROM current_scores GROUP BY order_id HAVING count(*) > 1)) AS repeated_ids,
        (SELECT count(*) FROM expected_keys ANTI JOIN current_scores USING (order_id)) AS missing_ids,
        (SELECT count(DISTINCT order_id) FROM current_scores ANTI JOIN expected_keys USING (order_id))
            AS unexpected_ids,
        count(*) FILTER (score IS NULL OR isnan(score)) AS missing_scores,
        count(*) FILTER (NOT isnan(score) AND (score < 0 OR score > 1)) AS out_of_range_scores,
        (SELECT list(column_name) = ['order_id', 'score'] FROM (DESCRIBE current_scores)) AS columns_ok
    FROM current_scores
)
SELECT *, columns_ok AND prediction_rows = expected_rows
    AND greatest(repeated_ids, missing_ids, unexpected_ids, missing_scores, out_of_range_scores) = 0 AS passed
FROM faults
