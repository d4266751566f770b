WITH daily AS (
    SELECT app_id, posted_at::DATE AS day, count(*) AS complaints
    FROM (${current_reviews}) WHERE score IN (1, 2) AND posted_at IS NOT NULL GROUP BY ALL
), days_before AS (
    SELECT d.*, coalesce(earlier.complaints, 0) AS x
    FROM daily d CROSS JOIN generate_series(1, 28) steps(back)
    LEFT JOIN daily earlier ON earlier.app_id = d.app_id AND earlier.day = d.day - back::INTEGER
)
SELECT app_id, day, complaints, avg(x) AS baseline_mean, stddev_pop(x) AS baseline_sd,
    complaints >= 5 AND sum(complaints - x) > 0
        AND sum(complaints - x) * sum(complaints - x) > 9 * (28 * sum(x * x) - sum(x) * sum(x)) AS is_spike
FROM days_before GROUP BY app_id, day, complaints
