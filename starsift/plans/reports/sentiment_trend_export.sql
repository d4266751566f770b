SELECT dense_rank() OVER (ORDER BY month)::INT AS row_position,
    dense_rank() OVER (ORDER BY bank)::INT AS column_position, month, bank, avg_sentiment
FROM (${monthly_sentiment})
