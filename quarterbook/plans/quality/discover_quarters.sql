-- uses: delivered_row_counts
-- Each folder's row counts and whether it can be consolidated.
SELECT
    quarter,
    CASE
        WHEN NOT regexp_full_match(quarter, '[0-9]{4}[qQ][0-9]') THEN 'ignored'
        WHEN sub_rows = 0 OR num_rows = 0 THEN 'incomplete'
        ELSE 'ready'
    END AS status,
    sub_rows, num_rows, tag_rows, pre_rows
FROM (
    SELECT
        quarter,
        coalesce(max(row_count) FILTER (table_name = 'sub'), 0) AS sub_rows,
        coalesce(max(row_count) FILTER (table_name = 'num'), 0) AS num_rows,
        coalesce(max(row_count) FILTER (table_name = 'tag'), 0) AS tag_rows,
        coalesce(max(row_count) FILTER (table_name = 'pre'), 0) AS pre_rows
    FROM delivered_row_counts
    GROUP BY quarter
)
