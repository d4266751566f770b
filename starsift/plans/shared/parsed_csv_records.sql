-- CSV records with their kind (header, rejected or parsed) and their five typed values.
WITH split AS (
    SELECT *, regexp_extract_all(',' || record_text, ',("(?:[^"]|"")*"|[^,]*)', 1) AS raw FROM csv_records
), unquoted AS (
    SELECT *, [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END FOR f IN raw] AS texts
    FROM split
), fields AS (
    SELECT *, [CASE WHEN f NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
        '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
        THEN f END FOR f IN texts] AS field
    FROM unquoted
)
SELECT record_seq, file_name, record_text,
    CASE WHEN regexp_full_match(record_text, '\x{FEFF}?review,rating,date,bank,source') THEN 'header'
        WHEN len(field) <> 5 THEN 'rejected' ELSE 'parsed' END AS kind,
    field[1] AS review,
    CASE WHEN regexp_full_match(field[2], '-?\d{1,9}(\.\d+)?')
        THEN split_part(field[2], '.', 1)::INTEGER END AS rating,
    CASE WHEN regexp_full_match(field[3], '\d{4}-\d{1,2}-\d{1,2}') AND field[3] NOT LIKE '0000%'
        THEN try_cast(field[3] AS DATE) END AS date,
    field[4] AS bank, field[5] AS source
FROM fields
