-- Each of texts(id, text), cleaned and lemmatised.
WITH pieces AS (
    SELECT id, unnest(found) AS piece, generate_subscripts(found, 1) AS position
    FROM (
        SELECT id, flatten([
            CASE WHEN w IN ('cannot', 'gimme', 'gonna', 'gotta', 'lemme', 'wanna') THEN [w[:3], w[4:]] ELSE [w] END
            FOR w IN regexp_extract_all(regexp_replace(lower(text), '[^a-z\t-\r\x{85}\p{Z}]', '', 'g'), '[a-z]+')
        ]) AS found
        FROM texts
    )
), tokens AS (
    SELECT * FROM pieces
    WHERE length(piece) >= 3 AND piece NOT IN (SELECT word FROM stopwords WHERE list_name = 'cleaning')
), irregular AS (
    SELECT unnest(irregular_forms) AS piece, lemma FROM nouns
), endings(plural, singular) AS (
    VALUES ('s', ''), ('ses', 's'), ('ves', 'f'), ('xes', 'x'), ('zes', 'z'), ('ches', 'ch'), ('shes', 'sh'),
        ('men', 'man'), ('ies', 'y')
), candidates AS (
    SELECT piece, piece AS lemma FROM tokens
    UNION SELECT piece, lemma FROM irregular
    UNION SELECT piece, left(piece, length(piece) - length(plural)) || singular
    FROM tokens ANTI JOIN irregular USING (piece) JOIN endings ON ends_with(piece, plural)
), lemmas AS (
    SELECT piece, first(lemma ORDER BY length(lemma), lemma <> piece, lemma) AS lemma
    FROM candidates SEMI JOIN nouns USING (lemma) GROUP BY piece
)
SELECT id, coalesce(string_agg(coalesce(lemma, piece), ' ' ORDER BY position), '') AS cleaned_review
FROM texts LEFT JOIN tokens USING (id) LEFT JOIN lemmas USING (piece) GROUP BY id
