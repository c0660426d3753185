"""Reference DuckDB queries for independently validating the deduplication jobs. Not designed to scale.

The queries compare all windows directly by content and assume that `doc_id` is unique.
"""

PASSAGE_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = 20 AS is_whole
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), judged AS (
    SELECT *, is_whole AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
    FROM judged
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

SUBSTRING_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
), repeated_passages AS (
    SELECT doc_id, place
    FROM (SELECT *, unnest(range(1, len(words) - 49)) AS place FROM split)
    QUALIFY count(*) OVER (PARTITION BY array_to_string(words[place:place + 50], ' ')) > 1
), repeated_words AS (
    SELECT doc_id, count(DISTINCT word_place) AS n_words
    FROM (SELECT doc_id, unnest(range(place, place + 51)) AS word_place FROM repeated_passages)
    GROUP BY doc_id
), places AS (
    SELECT doc_id, encode(text) AS bytes, unnest(range(1, strlen(text) + 1)) AS place FROM documents
), strings AS (
    SELECT
        doc_id,
        place,
        hex(bytes[place:place]) AS byte,
        unhex(sha256(bytes[place:place + 399])) AS digest,
        place + 399 <= octet_length(bytes) AS is_whole
    FROM places
), judged AS (
    SELECT doc_id, place, byte, is_whole AND count(*) OVER (PARTITION BY digest) > 1 AS repeats FROM strings
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 399 PRECEDING) AS removed
    FROM judged
), runs AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens_run
    FROM covered
)
SELECT
    doc_id,
    count(byte) AS n_bytes,
    count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (opens_run) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256,
    coalesce(max(n_words), 0) AS n_repeated_words,
    n_removed > 0 OR n_repeated_words > 0 AS has_repeat
FROM documents LEFT JOIN runs USING (doc_id) LEFT JOIN repeated_words USING (doc_id)
GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT
        doc_id,
        unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT own.doc_id, other.doc_id AS partner, count(*) AS n_shared
    FROM shingles AS own JOIN shingles AS other USING (shingle) GROUP BY ALL
), links AS (
    SELECT shared.doc_id, partner
    FROM shared JOIN sizes AS own USING (doc_id) JOIN sizes AS other ON other.doc_id = partner
    WHERE 100 * n_shared >= 80 * (own.n_shingles + other.n_shingles - n_shared)
), reached AS (
    SELECT doc_id, doc_id AS via FROM documents
    UNION
    SELECT reached.doc_id, partner FROM reached JOIN links ON links.doc_id = via
)
SELECT doc_id, n_shingles, min(via) AS component_id, doc_id = min(via) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""
