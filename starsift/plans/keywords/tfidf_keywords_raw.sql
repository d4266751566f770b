WITH texts AS (
    SELECT review_id AS id, bank, coalesce(review, 'nan') AS text FROM labelled_reviews WHERE bank IS NOT NULL
)
SELECT * FROM (${text_keywords})
