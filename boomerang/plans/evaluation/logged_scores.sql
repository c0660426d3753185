SELECT 'champion' AS model, * EXCLUDE (challenger_score) FROM past_scores
UNION ALL
SELECT 'challenger', * EXCLUDE (score) FROM past_scores
