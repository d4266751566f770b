WITH analysed AS (${typed_reviews})
SELECT * FROM (${summary_per_bank})
