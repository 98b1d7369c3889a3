-- uses: cleaned_cells
-- The smallest integer type of each whole-number column.
SELECT *, CASE
    WHEN min_value >= -128 AND max_value <= 127 THEN 'tinyint'
    WHEN min_value >= -32768 AND max_value <= 32767 THEN 'smallint'
    WHEN min_value >= -2147483648 AND max_value <= 2147483647 THEN 'int'
    WHEN min_value IS NOT NULL THEN 'bigint'
END AS storage_type
FROM (
    SELECT
        table_name, quarter, column_name,
        min(try_cast(cell AS BIGINT)) AS min_value, max(try_cast(cell AS BIGINT)) AS max_value
    FROM cleaned_cells
    WHERE column_name IN (
        'company_id', 'sic_code', 'fiscal_year', 'quarters', 'is_custom', 'is_abstract',
        'report_number', 'line_number', 'is_parenthetical'
    )
    GROUP BY ALL
)
