-- uses: prepare_features
SELECT side, (row_number() OVER (PARTITION BY side ORDER BY if(side = 'highest', -score, score), order_id))::INT
        AS score_rank,
    order_id, score, customer_prior_returns, customer_prior_orders, smoothed_customer_return_rate, payment_mode,
    list_price_inr, promised_delivery_days, family, shield_member
FROM (SELECT *, unnest(['highest', 'lowest']) AS side FROM current_scores) JOIN prepare_features USING (order_id)
WHERE dataset = 'unlabelled' AND isfinite(score) AND score BETWEEN 0 AND 1
QUALIFY score_rank <= if(side = 'highest', 10, 3)
