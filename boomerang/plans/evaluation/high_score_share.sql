-- uses: past_and_current_scores
SELECT cutoff, count(*) FILTER (dataset = 'past' AND score >= cutoff) AS past_count,
    avg((score >= cutoff)::INT) FILTER (dataset = 'past') AS past_share,
    count(*) FILTER (dataset = 'current' AND score >= cutoff) AS current_count,
    avg((score >= cutoff)::INT) FILTER (dataset = 'current') AS current_share,
    current_share - past_share AS share_shift
FROM (SELECT unnest([0.25, 0.5, 0.9]::DOUBLE[]) AS cutoff) LEFT JOIN past_and_current_scores ON true
GROUP BY cutoff
