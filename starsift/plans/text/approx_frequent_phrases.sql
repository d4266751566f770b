WITH phrases AS (
    SELECT unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, len(words) - 1)]) AS phrase
    FROM (SELECT regexp_extract_all(lower(content), '\p{L}+') AS words FROM landed_reviews WHERE score IN (1, 2))
)
SELECT phrase, count(*) AS occurrences FROM phrases GROUP BY phrase
HAVING count(*) * 1000 >= (SELECT count(*) FROM phrases)
