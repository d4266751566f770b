-- The sentiment tokens of texts(id, text), with their positions and whether each is shouted.
WITH pieces AS (
    SELECT id, unnest(found) AS piece, generate_subscripts(found, 1) AS position
    FROM (SELECT id, regexp_extract_all(text, '[^\t-\r\x{85}\p{Z}]{2,}') AS found FROM texts)
), parts AS (
    SELECT *, regexp_extract(piece, '^([[:punct:]]*)([^[:punct:]]{2,})([[:punct:]]*)$', ['l', 'word', 'r']) AS p
    FROM pieces
), stripped AS (
    SELECT id, position,
        CASE WHEN (p.l = '' OR p.r = '') AND p.l || p.r IN ('.', '!', '?', ',', ';', ':', '-', '''', '"',
            '!!', '!!!', '??', '???', '?!?', '!?!', '?!?!', '!?!?') THEN p.word ELSE piece END AS token,
        regexp_matches(token, '\p{Lu}') AND NOT regexp_matches(token, '\p{Ll}') AS capitals
    FROM parts
)
SELECT id, position, token, capitals AND NOT bool_and(capitals) OVER (PARTITION BY id) AS shouted FROM stripped
