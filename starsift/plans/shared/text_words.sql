-- The words of texts(id, text) that are no keyword stop words, each with the next such word.
SELECT id, word, lead(word) OVER (PARTITION BY id ORDER BY position) AS next_word
FROM (
    SELECT id, unnest(found) AS word, generate_subscripts(found, 1) AS position
    FROM (SELECT id, regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}') AS found FROM texts)
)
WHERE word NOT IN (SELECT word FROM stopwords WHERE list_name = 'keywords')
