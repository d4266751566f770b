WITH missing AS (
    SELECT ['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>',
        'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'] AS markers
)
SELECT review_id,
    if(review IN markers, NULL, review) AS review,
    rating,
    if(review_date IN markers, NULL, review_date) AS review_date,
    if(bank IN markers, NULL, bank) AS bank,
    if(source IN markers, NULL, source) AS source,
    if(sentiment_label IN markers, NULL, sentiment_label) AS sentiment_label,
    if(isnan(sentiment_score), NULL, sentiment_score) AS sentiment_score,
    if(identified_theme IN markers, NULL, identified_theme) AS identified_theme
FROM labelled_reviews, missing
