WITH texts AS (
    SELECT place AS id, review AS text, * FROM (${collected_reviews})
    WHERE review NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
        '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
), analysed AS (
    SELECT id AS review_id, bank, review, rating, sentiment_score AS score, sentiment_label, identified_theme
    FROM texts JOIN (${text_sentiment}) USING (id) JOIN (${text_built_in_themes}) USING (id)
)
SELECT * FROM (${summary_per_bank})
