WITH ratings AS (
    SELECT bank, rating::DOUBLE AS rating FROM labelled_reviews WHERE bank IS NOT NULL AND rating IS NOT NULL
), quartiles AS (
    SELECT bank, count(*) AS n, quantile_cont(rating, 0.25) AS q1, quantile_cont(rating, 0.5) AS median,
        quantile_cont(rating, 0.75) AS q3
    FROM ratings GROUP BY bank
), boxes AS (
    SELECT bank, n, q1, median, q3,
        least(q1, min(rating) FILTER (rating >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
        greatest(q3, max(rating) FILTER (rating <= q3 + 1.5 * (q3 - q1))) AS whisker_high
    FROM quartiles JOIN ratings USING (bank) GROUP BY bank, n, q1, median, q3
)
SELECT boxes.*, count(*) FILTER (rating < whisker_low OR rating > whisker_high) AS n_outliers
FROM boxes JOIN ratings USING (bank) GROUP BY ALL
