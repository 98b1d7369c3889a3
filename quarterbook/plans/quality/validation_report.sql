-- uses: delivered_cells, missing_value_profile, categorical_profile, invalid_values, delivered_duplicates, cleaned_duplicates
-- Every check before and after cleaning.
SELECT *, IF(check_name IN ('missing', 'distinct'), NULL, value = 0) AS passed
FROM (
    SELECT table_name, quarter, 'before' AS stage, 'missing' AS check_name, column_name, count(*) - count(cell) AS value
    FROM delivered_cells
    GROUP BY ALL
    UNION ALL
    SELECT table_name, quarter, 'after', 'missing', column_name, missing_count FROM missing_value_profile
    UNION ALL
    SELECT table_name, quarter, 'before', 'distinct', column_name, count(DISTINCT cell)
    FROM delivered_cells SEMI JOIN categorical_profile USING (table_name, column_name)
    GROUP BY ALL
    UNION ALL
    SELECT table_name, quarter, 'after', 'distinct', column_name, unique_values FROM categorical_profile
    UNION ALL
    SELECT table_name, quarter, unnest(['before', 'after']), 'invalid_' || kind, column_name, invalid_count
    FROM invalid_values
    UNION ALL
    SELECT
        table_name, quarter, stage,
        unnest(['duplicate_rows', 'duplicate_keys']), '*', unnest([duplicate_rows, duplicate_keys])
    FROM (SELECT *, 'before' AS stage FROM delivered_duplicates UNION ALL SELECT *, 'after' FROM cleaned_duplicates)
)
