-- uses: scores_by_period
SELECT model, period, [
    sorted[i * last // 10 + 1] + (sorted[(i * last + 9) // 10 + 1] - sorted[i * last // 10 + 1]) * (i * last % 10 / 10)
    FOR i IN range(11)
] AS deciles
FROM (
    SELECT model, period, list(score ORDER BY score) AS sorted, count(*) - 1 AS last FROM scores_by_period GROUP BY ALL
)
