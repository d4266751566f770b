WITH texts AS (SELECT review_id AS id, review AS text FROM labelled_reviews)
SELECT id AS review_id, term, len(string_split(term, ' '))::INTEGER AS n, tf FROM (${text_terms})
