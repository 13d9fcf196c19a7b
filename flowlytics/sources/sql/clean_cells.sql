-- The table "cells", which the enclosing statement defines, without missing markers and padding.
SELECT regexp_replace(
    if(COLUMNS(*) IS NULL OR COLUMNS(*) IN (
        'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA',
        '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
    ), '', COLUMNS(*)),
    '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')
FROM cells
