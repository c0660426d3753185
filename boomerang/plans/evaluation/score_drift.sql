-- uses: past_and_current_scores
SELECT dataset, count(score) AS score_count, avg(score) AS mean_score, stddev_pop(score) AS std_score,
    min(score) AS min_score, quantile_cont(score, 0.25) AS p25, quantile_cont(score, 0.5) AS p50,
    quantile_cont(score, 0.75) AS p75, max(score) AS max_score, count(*) FILTER (score >= 0.12) AS flagged_count,
    avg((score >= 0.12)::INT) AS flagged_share,
    flagged_share - (SELECT avg((score >= 0.12)::INT) FROM past_scores) AS share_shift
FROM (SELECT unnest(['past', 'current']) AS dataset) LEFT JOIN past_and_current_scores USING (dataset)
GROUP BY dataset
