-- uses: all_orders
WITH categories AS (
    SELECT dataset, unnest(['payment_mode', 'sales_channel', 'shield_member']) AS column_name,
        unnest([payment_mode, sales_channel, coalesce(shield_member, 'MISSING')]) AS category
    FROM all_orders LEFT JOIN customer_accounts USING (customer_id)
), percents AS (
    SELECT column_name, category,
        count(*) FILTER (dataset = 'labelled') AS labelled_count,
        round_even(100 * labelled_count / (SELECT greatest(count(*), 1) FROM labelled_orders) * 100, 0) / 100
            AS labelled_pct,
        count(*) FILTER (dataset = 'unlabelled') AS unlabelled_count,
        round_even(100 * unlabelled_count / (SELECT greatest(count(*), 1) FROM unlabelled_orders) * 100, 0) / 100
            AS unlabelled_pct
    FROM categories GROUP BY column_name, category
)
SELECT *, round(unlabelled_pct - labelled_pct, 2) AS shift_points FROM percents
