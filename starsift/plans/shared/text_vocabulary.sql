-- The 50 most frequent terms of each bank in texts(id, bank, text).
SELECT bank, row_number() OVER (PARTITION BY bank ORDER BY total_count DESC, term)::INTEGER AS position,
    term, total_count, doc_count, ln((1 + documents) / (1 + doc_count)) + 1 AS idf
FROM (
    SELECT bank, term, sum(tf)::BIGINT AS total_count, count(*) AS doc_count
    FROM (${text_terms}) JOIN texts USING (id) GROUP BY ALL
) JOIN (SELECT bank, count(*) AS documents FROM texts GROUP BY bank) USING (bank)
QUALIFY position <= 50
