SELECT row_number() OVER (ORDER BY r.review_id) AS review_id, bank_id, left(review, 2000) AS review_text, rating,
    day AS review_date, sentiment_label, score AS sentiment_score, identified_theme, source
FROM (${typed_reviews}) r JOIN (${registry_banks}) USING (bank)
WHERE (r.review_date IS NULL OR day IS NOT NULL)
    AND (length(sentiment_label) > 50 OR length(identified_theme) > 100 OR length(source) > 100) IS NOT TRUE
