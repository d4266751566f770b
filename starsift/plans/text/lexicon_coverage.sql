WITH occurrences AS (
    SELECT ingest_seq, unnest(regexp_extract_all(lower(content), '\p{L}+')) AS word FROM landed_reviews
)
SELECT app_id, lang, count(DISTINCT ingest_seq) AS reviews,
    count(DISTINCT ingest_seq) FILTER (token IS NOT NULL) AS covered_reviews,
    count(word) AS words, count(token) AS known_words,
    count(DISTINCT word) FILTER (token IS NULL) AS unknown_types, covered_reviews / reviews AS covered_share
FROM landed_reviews LEFT JOIN occurrences USING (ingest_seq) LEFT JOIN lexicon ON word = token
GROUP BY app_id, lang
