-- uses: cleaned_cells, delivered_cells
-- Absent and unreadable dates and numbers.
SELECT table_name, quarter, column_name, kind, null_count, invalid_count, invalid_count = 0 AS passed
FROM (VALUES
    ('sub', 'accepted', 'date'), ('sub', 'filing_date', 'date'), ('sub', 'report_period', 'date'),
    ('sub', 'fiscal_year', 'number'),
    ('num', 'report_date', 'date'), ('num', 'reported_value', 'number'), ('num', 'quarters', 'number'),
    ('pre', 'line_number', 'number'), ('pre', 'report_number', 'number'), ('pre', 'is_parenthetical', 'number'),
    ('pre', 'report_file', 'number')
) checked (table_name, column_name, kind)
JOIN (
    SELECT table_name, quarter, column_name, count(*) - count(cell) AS null_count FROM delivered_cells GROUP BY ALL
) USING (table_name, column_name)
JOIN (
    SELECT table_name, quarter, column_name, count(*) FILTER (
        cell IS NULL OR column_name = 'report_file' AND NOT (
            regexp_full_match(cell, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
            AND coalesce(isfinite(try_cast(cell AS DOUBLE)), false)
        )
    ) AS invalid_count
    FROM cleaned_cells
    GROUP BY ALL
) USING (table_name, quarter, column_name)
