-- uses: request_scores
SELECT received_at::DATE AS received_date, count(*) AS request_count, count(p) AS accepted_count,
    count(*) - count(p) AS rejected_count, count(*) FILTER (p >= 0.12) AS flagged_count, avg(score) AS mean_score,
    avg((p >= 0.12)::INT) AS flagged_share,
    flagged_share - (SELECT avg((score >= 0.12)::INT) FROM past_scores) AS share_shift
FROM scoring_requests LEFT JOIN request_scores USING (request_id)
GROUP BY received_date
