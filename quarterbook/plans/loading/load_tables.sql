-- uses: delivered_row_counts
-- What a first load of everything stores.
SELECT table_name, quarter, true AS is_new, row_count AS rows_stored FROM delivered_row_counts
