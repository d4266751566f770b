WITH texts AS (
    SELECT review_id AS id, bank, review AS text FROM labelled_reviews WHERE bank IS NOT NULL AND review IS NOT NULL
)
SELECT * FROM (${text_vocabulary})
