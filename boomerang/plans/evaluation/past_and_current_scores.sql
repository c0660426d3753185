SELECT 'past' AS dataset, score FROM past_scores
UNION ALL
SELECT 'current', score FROM current_scores WHERE isfinite(score) AND score BETWEEN 0 AND 1
