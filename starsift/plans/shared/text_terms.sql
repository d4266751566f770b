-- How often each word and word pair occurs in each of texts(id, text).
SELECT id, term, count(*) AS tf
FROM (SELECT id, unnest([word, word || ' ' || next_word]) AS term FROM (${text_words}))
WHERE term IS NOT NULL GROUP BY ALL
