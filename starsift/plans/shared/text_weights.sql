-- The normalised TF-IDF weights of texts(id, bank, text).
SELECT bank, id, term, tf * idf / sqrt(sum(tf * idf * tf * idf) OVER (PARTITION BY id)) AS weight
FROM (${text_terms}) JOIN texts USING (id) JOIN (${text_vocabulary}) USING (bank, term)
