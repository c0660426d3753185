-- uses: score_deciles
SELECT model, period, deciles[10] AS cutoff, count(*) AS top_count, avg(score) AS mean_score,
    avg(returned) AS return_rate, avg(score) - avg(returned) AS gap
FROM scores_by_period JOIN score_deciles USING (model, period)
WHERE score >= deciles[10]
GROUP BY ALL
