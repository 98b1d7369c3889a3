-- uses: cleaned_cells, cleaned_duplicates, delivered_row_counts
-- Size, nulls and duplicates of each cleaned table and quarter.
SELECT table_name, quarter, row_count, column_count, null_cells, duplicate_rows, duplicate_keys
FROM (
    SELECT table_name, quarter, count(DISTINCT column_name)::INTEGER AS column_count, count(*) - count(cell) AS null_cells
    FROM cleaned_cells
    GROUP BY ALL
)
JOIN cleaned_duplicates USING (table_name, quarter)
JOIN delivered_row_counts USING (table_name, quarter)
