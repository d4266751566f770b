WITH changes AS (
    SELECT *, left(review, 2000) AS review_text
    FROM (${typed_reviews}) JOIN banks ON bank = bank_name
    WHERE review IS NOT NULL AND sentiment_label IS NOT NULL
    QUALIFY review_id = max(review_id) OVER (PARTITION BY bank_id, review_text)
)
SELECT review_id, bank_id, review_text, sentiment_label,
    if(isnan(sentiment_score), NULL, sentiment_score) AS sentiment_score, identified_theme, 'kept' AS action
FROM stored_reviews ANTI JOIN changes USING (bank_id, review_text)
UNION ALL
SELECT s.review_id, bank_id, review_text, c.sentiment_label, c.score, c.identified_theme, 'updated'
FROM stored_reviews s JOIN changes c USING (bank_id, review_text)
UNION ALL
SELECT (SELECT coalesce(max(review_id), 0) FROM stored_reviews) + row_number() OVER (ORDER BY review_id),
    bank_id, review_text, sentiment_label, score, identified_theme, 'inserted'
FROM changes ANTI JOIN stored_reviews USING (bank_id, review_text)
