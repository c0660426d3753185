-- uses: score_orders
SELECT row_number() OVER (ORDER BY score DESC, order_id) AS risk_rank, order_id, score, risk_band
FROM score_orders
QUALIFY 10 * (risk_rank - 1) < count(*) OVER ()
