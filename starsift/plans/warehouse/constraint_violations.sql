WITH of_banks AS (
    SELECT count(*) FILTER (bank_id IS NULL OR id_sharers > 1) AS bank_id_key,
        count(*) FILTER (bank_name IS NULL OR name_sharers > 1) AS bank_name_key,
        count(*) FILTER (length(bank_name) > 255) AS bank_name_length,
        count(*) FILTER (length(app_name) > 255) AS app_name_length
    FROM (
        SELECT *, count(*) OVER (PARTITION BY bank_id) AS id_sharers,
            count(*) OVER (PARTITION BY bank_name) AS name_sharers
        FROM banks
    )
), of_reviews AS (
    SELECT count(*) FILTER (review_id IS NULL OR sharers > 1) AS review_id_key,
        count(*) FILTER (bank_id IS NOT NULL AND NOT has_bank) AS bank_id_reference,
        count(*) FILTER (rating NOT BETWEEN 1 AND 5) AS rating_range,
        count(*) FILTER (length(sentiment_label) > 50) AS sentiment_label_length,
        count(*) FILTER (length(identified_theme) > 100) AS identified_theme_length,
        count(*) FILTER (length(source) > 100) AS source_length
    FROM (
        SELECT *, count(*) OVER (PARTITION BY review_id) AS sharers,
            EXISTS (FROM banks WHERE bank_id = r.bank_id) AS has_bank
        FROM stored_reviews r
    )
)
SELECT rule, violations FROM (FROM of_banks, of_reviews) UNPIVOT (violations FOR rule IN (COLUMNS(*)))
