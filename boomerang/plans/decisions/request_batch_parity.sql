-- uses: request_scores, score_orders
SELECT request_id, order_id, request_scores.score AS request_score, score_orders.score AS batch_score,
    (r.order_placed_at, r.customer_id, r.sku, r.sales_channel, r.payment_mode, r.discount_pct, r.qty,
     r.order_value_inr, r.promised_delivery_days, regexp_extract(r.delivery_pincode, '\d+'),
     regexp_extract(r.is_gift, '[YN]'), r.customer_prior_orders, r.customer_prior_returns)
    IS NOT DISTINCT FROM
    (o.order_placed_at, o.customer_id, o.sku, o.sales_channel, o.payment_mode, o.discount_pct, o.qty,
     o.order_value_inr, o.promised_delivery_days, o.delivery_pincode,
     o.is_gift, o.customer_prior_orders, o.customer_prior_returns) AS same_input,
    request_score = batch_score AS agrees
FROM request_scores JOIN parse_requests r USING (request_id)
JOIN score_orders USING (order_id) JOIN unlabelled_orders o USING (order_id)
