-- uses: delivered_row_counts
-- What each call of the default rollout stores.
SELECT
    table_name,
    quarter,
    CASE
        WHEN quarter = '2024q1' AND table_name = 'num' THEN 1
        WHEN quarter = '2024q1' THEN 2
        WHEN quarter = '1999q1' THEN 3
        WHEN table_name = 'sub' THEN 4
        ELSE 5
    END AS written_by_call,
    row_count AS rows_stored
FROM delivered_row_counts
