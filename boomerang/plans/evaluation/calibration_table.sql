-- uses: score_deciles
WITH binned AS (
    SELECT *, greatest(len([edge FOR edge IN edges IF edge < score]), 1)::INT AS bin_no
    FROM logged_scores
    JOIN (SELECT model, list_sort(list_distinct(deciles)) AS edges FROM score_deciles WHERE period = 'pooled')
    USING (model)
)
SELECT model, bin_no, edges[bin_no] AS edge_low, coalesce(edges[bin_no + 1], edges[bin_no]) AS edge_high,
    count(*) AS order_count, sum(returned)::BIGINT AS return_count, avg(returned) AS return_rate,
    avg(score) AS mean_score, avg(score) - avg(returned) AS gap
FROM binned GROUP BY model, bin_no, edges
