WITH dimension AS (
    SELECT 'before' AS state, bank_id, bank_name FROM banks
    UNION ALL SELECT 'after', bank_id, bank FROM (${registry_banks})
), fact AS (
    SELECT 'before' AS state, bank_id, review_date, rating FROM stored_reviews
    UNION ALL SELECT 'after', bank_id, review_date, rating FROM (${warehouse_refresh_job})
), months AS (
    SELECT state, bank_id, coalesce(strftime(review_date, '%Y-%m'), 'undated') AS month, count(*) AS review_count,
        sign(sum(rating)) * ((abs(sum(rating)) * 200 + count(rating)) // (2 * nullif(count(rating), 0))) AS hundredths
    FROM fact GROUP BY 1, 2, 3
)
SELECT state, bank_id, bank_name, month, coalesce(review_count, 0) AS review_count,
    (hundredths::BIGINT * 0.01)::DECIMAL(12, 2) AS avg_rating
FROM dimension LEFT JOIN months USING (state, bank_id)
