-- The theme of each of texts(id, text) by the full and by the core built-in dictionary.
WITH dictionary(priority, theme, core, extra) AS (VALUES
    (1, 'Account Access Issues',
        'access authentication expired locked login logout otp password pin session sign', NULL),
    (2, 'Transaction Performance',
        'crash delay error failed fast freeze loading money payment receive send slow stuck transaction transfer',
        NULL),
    (3, 'UI and Design', 'button design easy friendly interface layout navigation screen simple ui update user',
        'app feature new old version'),
    (4, 'Customer Support', 'agent call complaint contact customer help response service solve staff support',
        'feedback fix issue problem'),
    (5, 'Feature Requests', 'add better biometric fingerprint improve missing need please request want wish',
        'balance functionality notification option statement')
), scores AS (
    SELECT id, priority, theme,
        len([k FOR k IN string_split(core, ' ') IF contains(lower(text), k)]) AS core_hits,
        len([k FOR k IN string_split(concat_ws(' ', core, extra), ' ') IF contains(lower(text), k)]) AS hits
    FROM texts, dictionary
)
SELECT id,
    coalesce(first(theme ORDER BY hits DESC, priority) FILTER (hits > 0), 'General') AS identified_theme,
    coalesce(first(theme ORDER BY core_hits DESC, priority) FILTER (core_hits > 0), 'General') AS core_theme
FROM scores GROUP BY id
