SELECT row_number() OVER (ORDER BY record_seq) AS review_id, bank_id, left(review, 2000) AS review_text, rating,
    date AS review_date, NULL::VARCHAR AS sentiment_label, NULL::DOUBLE AS sentiment_score,
    NULL::VARCHAR AS identified_theme, source
FROM (${csv_scan}) JOIN (${registry_banks}) USING (bank)
WHERE source IS NULL OR length(source) <= 100
