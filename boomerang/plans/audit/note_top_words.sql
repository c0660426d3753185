-- uses: note_word_counts
SELECT returned, word_rank, word, occurrences, 100 * occurrences / notes AS per_100_notes
FROM note_word_counts
JOIN (SELECT returned, count(delivery_note) AS notes FROM labelled_orders GROUP BY ALL) USING (returned)
WHERE word_rank <= 20
