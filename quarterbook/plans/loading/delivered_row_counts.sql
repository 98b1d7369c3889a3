-- The rows of each delivered table and quarter.
SELECT 'sub' AS table_name, quarter, count(*) AS row_count FROM raw_sub GROUP BY quarter
UNION ALL
SELECT 'num' AS table_name, quarter, count(*) AS row_count FROM raw_num GROUP BY quarter
UNION ALL
SELECT 'tag' AS table_name, quarter, count(*) AS row_count FROM raw_tag GROUP BY quarter
UNION ALL
SELECT 'pre' AS table_name, quarter, count(*) AS row_count FROM raw_pre GROUP BY quarter
