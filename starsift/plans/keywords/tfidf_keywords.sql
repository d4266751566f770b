WITH cleaned AS (
    WITH texts AS (SELECT review_id AS id, review AS text FROM labelled_reviews) SELECT * FROM (${text_lemmas})
), texts AS (
    SELECT id, bank, cleaned_review AS text FROM cleaned JOIN labelled_reviews ON id = review_id
    WHERE bank IS NOT NULL AND cleaned_review <> '' QUALIFY count(*) OVER (PARTITION BY bank) >= 5
)
SELECT * FROM (${text_keywords})
