SELECT coalesce(strftime(review_date, '%Y-%m'), 'undated') AS month, count(*) AS row_count,
    count(DISTINCT bank_id) AS bank_count, count(*) FILTER (sentiment_label = 'negative') AS negative_count,
    coalesce(sum(length(review_text)), 0)::BIGINT AS text_length,
    min(review_id) AS min_review_id, max(review_id) AS max_review_id
FROM stored_reviews GROUP BY ALL
