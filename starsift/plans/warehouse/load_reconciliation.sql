WITH in_file AS (
    SELECT bank, left(review, 2000), rating FROM labelled_reviews
), in_table AS (
    SELECT bank_name AS bank, review_text, rating FROM stored_reviews LEFT JOIN banks USING (bank_id)
), sides AS (
    SELECT bank, 'file' AS side FROM in_file
    UNION ALL SELECT bank, 'table' FROM in_table
    UNION ALL SELECT bank, 'both' FROM (FROM in_file INTERSECT ALL FROM in_table)
)
SELECT bank, coalesce(bank IN (SELECT bank_name FROM banks), false) AS known_bank,
    count(*) FILTER (side = 'file') AS file_rows, count(*) FILTER (side = 'table') AS table_rows,
    count(*) FILTER (side = 'both') AS "matched",
    file_rows - "matched" AS only_in_file, table_rows - "matched" AS only_in_table
FROM sides GROUP BY bank
