WITH incoming AS (
    SELECT *, left(review, 2000) AS review_text
    FROM (${typed_reviews}) JOIN banks ON bank = bank_name
    WHERE review IS NOT NULL
    QUALIFY review_id = min(review_id) OVER (PARTITION BY bank_id, review_text)
)
SELECT (SELECT coalesce(max(review_id), 0) FROM stored_reviews)
        + row_number() OVER (ORDER BY incoming.review_id) AS review_id,
    bank_id, review_text, rating, day AS review_date, sentiment_label, score AS sentiment_score,
    identified_theme, source
FROM incoming ANTI JOIN stored_reviews USING (bank_id, review_text)
