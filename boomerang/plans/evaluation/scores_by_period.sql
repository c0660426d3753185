-- uses: logged_scores
SELECT model, unnest([strftime(order_placed_at, '%Y-%m'), 'pooled']) AS period, score, returned FROM logged_scores
