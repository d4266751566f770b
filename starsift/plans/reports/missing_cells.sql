SELECT count(*) AS row_count,
    5 * count(*) - count(review) - count(rating) - count(review_date) - count(bank) - count(source) AS missing_cells,
    round_even(missing_cells / nullif(5 * row_count, 0) * 100 * 100, 0) / 100 AS missing_pct,
    round_even(count(sentiment_label) / nullif(row_count, 0) * 100 * 10, 0) / 10 AS coverage_pct
FROM labelled_reviews
