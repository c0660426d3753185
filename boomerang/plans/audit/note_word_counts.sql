-- DuckDB's word boundaries are ASCII, so every other word character first becomes an underscore.
WITH words AS (
    SELECT returned, unnest(regexp_extract_all(
        regexp_replace(lower(delivery_note), '[^\x00-\x7f\pP\pS\pZ\pC]', '_', 'g'), '\b[a-z0-9'']+\b'
    )) AS word
    FROM labelled_orders
)
SELECT returned, word, count(*) AS occurrences,
    (row_number() OVER (PARTITION BY returned ORDER BY count(*) DESC, word))::INT AS word_rank
FROM words GROUP BY returned, word
