-- uses: note_word_counts
WITH content AS (
    SELECT returned, word, occurrences, (row_number() OVER (PARTITION BY returned ORDER BY word_rank))::INT AS place
    FROM note_word_counts
    WHERE word_rank <= 100 AND word NOT IN
        ('the', 'a', 'an', 'to', 'in', 'of', 'and', 'or', 'for', 'at', 'by', 'is', 'on', 'it', 'with', 'if')
    QUALIFY place <= 15
)
SELECT place AS word_rank, back.word AS returned_word, back.occurrences AS returned_occurrences,
    kept.word AS not_returned_word, kept.occurrences AS not_returned_occurrences
FROM (FROM content WHERE returned = 1) back FULL JOIN (FROM content WHERE returned = 0) kept USING (place)
