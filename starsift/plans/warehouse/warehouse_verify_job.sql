WITH per_bank AS (
    SELECT bank_name, count(review_id) AS reviews,
        sign(sum(rating)) * ((200 * abs(sum(rating)) + count(rating)) // (2 * count(rating))) AS hundredths
    FROM banks LEFT JOIN stored_reviews USING (bank_id) GROUP BY bank_name
), lines(report, subject, measure) AS (
    SELECT 'review_count', bank_name, reviews::DECIMAL(22, 2) FROM per_bank
    UNION ALL SELECT 'avg_rating', bank_name, hundredths::BIGINT * 0.01 FROM per_bank
    UNION ALL SELECT 'label_count', sentiment_label, count(*) FROM stored_reviews GROUP BY sentiment_label
    UNION ALL SELECT 'null_count', unnest(['review_text', 'rating', 'sentiment_label']), unnest([
        sum((review_text IS NULL)::INTEGER), sum((rating IS NULL)::INTEGER),
        sum((sentiment_label IS NULL)::INTEGER)])::BIGINT
    FROM stored_reviews
)
SELECT report,
    row_number() OVER (PARTITION BY report ORDER BY measure DESC NULLS FIRST, subject NULLS LAST)::INTEGER AS position,
    subject, measure::DECIMAL(22, 2) AS measure
FROM lines
