WITH entries AS (
    SELECT DISTINCT theme, keyword FROM themes
), matches AS (
    SELECT theme, keyword, ingest_seq, lower(content) AS text,
        count(*) OVER (PARTITION BY ingest_seq, theme) = 1 AS sole
    FROM landed_reviews JOIN entries ON contains(lower(content), keyword)
), judged AS (
    SELECT *, regexp_matches(text, '(^|[^\p{L}\p{N}])' || regexp_escape(keyword) || '($|[^\p{L}\p{N}])') AS whole
    FROM matches
)
SELECT theme, keyword, count(ingest_seq) AS matched_reviews, count(*) FILTER (whole) AS whole_word_reviews,
    count(*) FILTER (sole) AS sole_hit_reviews
FROM entries LEFT JOIN judged USING (theme, keyword) GROUP BY ALL
