-- Each distinct cell of an enclosing raw_cells(cell), read as text, as a number and as a date.
WITH texts AS (
    SELECT DISTINCT
        cell,
        regexp_replace(cell, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS text,
        regexp_replace(text, '(?s)[ T]\d\d?:\d\d.*', '') AS day_text
    FROM raw_cells
    -- The spellings of a missing cell.
    WHERE cell NOT IN (
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    )
),
parsed AS (
    SELECT
        *,
        CASE
            WHEN day_text ~ '\d{4}-\d\d?-\d\d?' THEN try_strptime(day_text, '%Y-%m-%d')
            WHEN day_text ~ '\d{4}-\d\d?' THEN try_strptime(day_text, '%Y-%m')
            WHEN day_text ~ '[A-Za-z]+ \d{4}' THEN try_strptime(day_text, ['%b %Y', '%B %Y'])
            WHEN day_text ~ '\d\d?/\d\d?/\d{4}'
                THEN try_strptime(day_text, ['%m/%d/%Y', '%d/%m/%Y'])
            WHEN day_text ~ '\d{4}/\d\d?/\d\d?' THEN try_strptime(day_text, '%Y/%m/%d')
            WHEN day_text ~ '\d{8}' THEN try_strptime(day_text, '%Y%m%d')
        END AS moment
    FROM texts
)
SELECT
    cell,
    text,
    CASE
        WHEN text ~ '[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity))'
        THEN TRY_CAST(text AS DOUBLE)
    END AS number,
    CASE WHEN year(moment) > 0 THEN moment::DATE END AS day
FROM parsed
