-- The generated ids follow the incoming ones only within a batch; this is the result of a single batch.
SELECT r.review_id AS input_review_id, row_number() OVER (ORDER BY r.review_id) AS review_id, bank_id,
    left(review, 2000) AS review_text, rating, day AS review_date, sentiment_label, score AS sentiment_score,
    identified_theme, source
FROM (${typed_reviews}) r JOIN banks ON bank = bank_name
