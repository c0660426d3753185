-- uses: score_orders
SELECT order_id, order_placed_at, score, risk_band, recommended_action LIKE 'Call%' AS flagged,
    CASE
        WHEN NOT flagged THEN 'not_flagged'
        WHEN left(md5('42:' || order_id), 8) <= '33333333' THEN 'uncalled'
        ELSE 'called'
    END AS arm
FROM score_orders JOIN unlabelled_orders USING (order_id)
