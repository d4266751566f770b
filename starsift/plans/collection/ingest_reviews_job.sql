SELECT review, rating, date, bank, source FROM (${collected_reviews})
