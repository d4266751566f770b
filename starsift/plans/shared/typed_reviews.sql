-- The analysed reviews with their real day and month, and a score that is null in place of NaN.
SELECT *,
    CASE WHEN regexp_full_match(review_date, '\d{4}-\d{1,2}-\d{1,2}') AND review_date NOT LIKE '0000%'
        THEN try_cast(review_date AS DATE) END AS day,
    strftime(day, '%Y-%m') AS month,
    CASE WHEN NOT isnan(sentiment_score) THEN sentiment_score END AS score
FROM labelled_reviews
