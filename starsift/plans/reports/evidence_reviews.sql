WITH quotes AS (
    SELECT * FROM labelled_reviews
    WHERE bank IS NOT NULL AND identified_theme IS NOT NULL AND sentiment_score <= -0.05
        AND regexp_matches(review, '[^\t-\r\x{85}\p{Z}]')
    QUALIFY row_number() OVER (PARTITION BY bank, identified_theme, review ORDER BY sentiment_score, review_id) = 1
)
SELECT bank, identified_theme,
    row_number() OVER (PARTITION BY bank, identified_theme ORDER BY sentiment_score, review_id)::INTEGER AS position,
    review_id, review, sentiment_score
FROM quotes QUALIFY position <= 3
