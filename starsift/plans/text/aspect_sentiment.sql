WITH cut AS (
    SELECT bank, ingest_seq, regexp_split_to_array(
        array_to_string([if(run = 'but', '.', run) FOR run IN regexp_extract_all(lower(content), '\p{L}+|\P{L}+')], ''),
        '[.;\n!?]') AS clauses
    FROM (${current_reviews}) JOIN apps USING (app_id)
), texts AS (
    SELECT bank, ingest_seq || '/' || generate_subscripts(clauses, 1) AS id, unnest(clauses) AS text FROM cut
), valences AS (
    SELECT id, sum(valence) AS valence
    FROM (SELECT id, unnest(regexp_extract_all(text, '\p{L}+')) AS token FROM texts) JOIN lexicon USING (token)
    GROUP BY id
)
SELECT bank, theme, count(*) AS mentions, count(*) FILTER (valence > 1e-9) AS positive,
    count(*) FILTER (valence < -1e-9) AS negative, avg(coalesce(valence, 0)) AS mean_valence
FROM (${text_theme_hits}) JOIN texts USING (id) LEFT JOIN valences USING (id) GROUP BY ALL
