-- Delivered texts that equal a usual missing-value word.
SELECT
    table_name, column_name,
    count(*) - count(cell) AS nulls_before,
    count(*) FILTER (is_token) AS token_rows,
    count(*) FILTER (is_token IS NOT false) AS nulls_after,
    coalesce(list_sort(list(DISTINCT cell) FILTER (is_token)), []) AS tokens
FROM (
    SELECT *, cell IN (
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>',
        'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ) AS is_token
    FROM (
        SELECT 'sub' AS table_name, column_name, cell
        FROM raw_sub UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
            "adsh", "name", "countryba", "stprba", "cityba", "zipba", "bas1", "bas2", "period", "fy", "fp", "filed",
            "form", "accepted", "countryinc", "stprinc"
        ))
        UNION ALL
        SELECT 'num' AS table_name, column_name, cell
        FROM raw_num UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
            "adsh", "tag", "version", "ddate", "uom", "segments", "coreg", "value", "footnote"
        ))
        UNION ALL
        SELECT 'tag' AS table_name, column_name, cell
        FROM raw_tag UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
            "tag", "version", "datatype", "iord", "crdr", "tlabel", "doc"
        ))
        UNION ALL
        SELECT 'pre' AS table_name, column_name, cell
        FROM raw_pre UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
            "adsh", "stmt", "rfile", "tag", "version", "plabel"
        ))
    )
)
GROUP BY ALL
