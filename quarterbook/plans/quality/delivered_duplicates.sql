-- Duplicate rows and business keys before cleaning.
SELECT
    'sub' AS table_name, quarter,
    sum(copies - 1)::BIGINT AS duplicate_rows, sum(IF(key_rows > 1, copies, 0))::BIGINT AS duplicate_keys
FROM (
    SELECT quarter, copies, sum(copies) OVER same_key AS key_rows
    FROM (SELECT *, count(*) AS copies FROM raw_sub GROUP BY ALL)
    WINDOW same_key AS (PARTITION BY quarter, adsh)
)
GROUP BY quarter
UNION ALL
SELECT
    'num' AS table_name, quarter,
    sum(copies - 1)::BIGINT AS duplicate_rows, sum(IF(key_rows > 1, copies, 0))::BIGINT AS duplicate_keys
FROM (
    SELECT quarter, copies, sum(copies) OVER same_key AS key_rows
    FROM (SELECT *, count(*) AS copies FROM raw_num GROUP BY ALL)
    WINDOW same_key AS (PARTITION BY quarter, adsh, tag, version, ddate, qtrs, uom)
)
GROUP BY quarter
UNION ALL
SELECT
    'tag' AS table_name, quarter,
    sum(copies - 1)::BIGINT AS duplicate_rows, sum(IF(key_rows > 1, copies, 0))::BIGINT AS duplicate_keys
FROM (
    SELECT quarter, copies, sum(copies) OVER same_key AS key_rows
    FROM (SELECT *, count(*) AS copies FROM raw_tag GROUP BY ALL)
    WINDOW same_key AS (PARTITION BY quarter, tag, version)
)
GROUP BY quarter
UNION ALL
SELECT
    'pre' AS table_name, quarter,
    sum(copies - 1)::BIGINT AS duplicate_rows, sum(IF(key_rows > 1, copies, 0))::BIGINT AS duplicate_keys
FROM (
    SELECT quarter, copies, sum(copies) OVER same_key AS key_rows
    FROM (SELECT *, count(*) AS copies FROM raw_pre GROUP BY ALL)
    WINDOW same_key AS (PARTITION BY quarter, adsh, report, line, tag)
)
GROUP BY quarter
