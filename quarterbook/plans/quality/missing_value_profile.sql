-- uses: cleaned_cells
-- The nulls of every column, ranked per table and quarter.
SELECT
    table_name, quarter, column_name, missing_count,
    round_even(10000 * missing_count / row_count, 0) / 100 AS missing_percent,
    row_number() OVER (PARTITION BY table_name, quarter ORDER BY missing_count DESC, column_name)::INTEGER AS position
FROM (
    SELECT table_name, quarter, column_name, count(*) - count(cell) AS missing_count, count(*) AS row_count
    FROM cleaned_cells
    GROUP BY ALL
)
