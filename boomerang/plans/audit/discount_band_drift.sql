-- uses: all_orders
WITH counts AS (
    SELECT band_low, band_high, count(*) FILTER (dataset = 'labelled') AS labelled_count,
        count(*) FILTER (dataset = 'unlabelled') AS unlabelled_count
    FROM (SELECT unnest([-1, 5, 10, 15, 20, 25, 30, 50]) AS band_low,
                 unnest([5, 10, 15, 20, 25, 30, 50, 100]) AS band_high)
    LEFT JOIN all_orders ON discount_pct > band_low AND discount_pct <= band_high
    GROUP BY ALL
)
SELECT band_low, band_high, labelled_count,
    round_even(100 * labelled_count / nullif(sum(labelled_count) OVER (), 0) * 100, 0) / 100 AS labelled_pct,
    unlabelled_count,
    round_even(100 * unlabelled_count / nullif(sum(unlabelled_count) OVER (), 0) * 100, 0) / 100 AS unlabelled_pct,
    round(unlabelled_pct - labelled_pct, 2) AS shift_points
FROM counts
