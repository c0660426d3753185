-- uses: prepare_features
WITH training AS (
    SELECT *, regexp_full_match(upper(is_gift), '[\s\v\x85\pZ]*(Y|1|TRUE)[\s\v\x85\pZ]*') AS gift
    FROM prepare_features WHERE dataset = 'labelled'
), by_value AS (
    SELECT reason_group, cohort, list(returned) AS outcomes FROM training
    UNPIVOT (cohort FOR reason_group IN (payment_mode AS payment, shield_member AS membership, family,
                                         sales_channel AS channel))
    GROUP BY ALL
), by_rule AS (
    SELECT list(returned) AS "overall all",
        list(returned) FILTER (payment_mode IN ('prepaid_upi', 'prepaid_card', 'emi')) AS "payment prepaid_all",
        list(returned) FILTER (customer_prior_returns = 0) AS "history 0",
        list(returned) FILTER (customer_prior_returns = 1) AS "history 1",
        list(returned) FILTER (customer_prior_returns = 2) AS "history 2",
        list(returned) FILTER (customer_prior_returns > 2) AS "history 3+",
        list(returned) FILTER (customer_prior_returns > 0) AS "history 1+",
        list(returned) FILTER (promised_delivery_days < 5) AS "delivery short",
        list(returned) FILTER (promised_delivery_days = 5) AS "delivery mid",
        list(returned) FILTER (promised_delivery_days > 5) AS "delivery long",
        list(returned) FILTER (discount_pct >= 15) AS "discount high",
        list(returned) FILTER (discount_pct < 15) AS "discount low",
        list(returned) FILTER (gift) AS "gift gift",
        list(returned) FILTER (NOT gift) AS "gift nongift",
        list(returned) FILTER (list_price_inr >= 15000) AS "price high",
        list(returned) FILTER (list_price_inr < 15000) AS "price not_high",
        list(returned) FILTER (list_price_inr <= 4000) AS "price low",
        list(returned) FILTER (list_price_inr > 4000) AS "price not_low",
        list(returned) FILTER (list_price_inr > 4000 AND list_price_inr < 15000) AS "price mid"
    FROM training
), cohorts AS (
    SELECT *, reason_group IN ('family', 'channel') AS has_rest FROM by_value
    UNION ALL
    SELECT split_part(name, ' ', 1), split_part(name, ' ', 2), coalesce(outcomes, []), false
    FROM by_rule UNPIVOT INCLUDE NULLS (outcomes FOR name IN (COLUMNS(*)))
), rest AS (
    SELECT *, if(has_rest, (SELECT count(*) FROM training) - len(outcomes), NULL) AS other_count,
        (SELECT sum(returned) FROM training) - list_sum(outcomes) AS other_returns
    FROM cohorts
)
SELECT reason_group, cohort, len(outcomes) AS order_count, round_even(list_avg(outcomes) * 1e5, 0) / 1e5 AS return_rate,
    other_count, round_even(other_returns / nullif(other_count, 0) * 1e5, 0) / 1e5 AS other_rate
FROM rest
