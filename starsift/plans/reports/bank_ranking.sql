SELECT bank, regexp_extract(bank, '([^\t-\r\x{85}\p{Z}]+)[\t-\r\x{85}\p{Z}]*$', 1) AS short_name,
    min(review_id) AS first_review_id, count(*) AS reviews, avg(rating) AS avg_rating, avg(score) AS avg_sentiment,
    row_number() OVER (ORDER BY count(*) DESC, bank)::INTEGER AS volume_rank,
    row_number() OVER (ORDER BY avg(rating) DESC NULLS LAST, bank)::INTEGER AS rating_rank
FROM (${typed_reviews}) WHERE bank IS NOT NULL GROUP BY bank
