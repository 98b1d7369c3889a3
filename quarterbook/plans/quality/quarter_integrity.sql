-- uses: discover_quarters, orphan_filing_ids, clean_filings
-- Each quarter's integrity verdict.
SELECT
    quarter,
    CASE WHEN NOT whole THEN 'SKIPPED' WHEN repeats + lost_facts + lost_lines = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
    IF(sub_rows = 0, ['sub'], []) || IF(num_rows = 0, ['num'], []) || IF(pre_rows = 0, ['pre'], []) AS missing_tables,
    sub_rows, num_rows, pre_rows,
    IF(whole, repeats, NULL) AS duplicate_filing_ids,
    IF(whole, lost_facts, NULL)::BIGINT AS num_orphans,
    IF(whole, lost_lines, NULL)::BIGINT AS pre_orphans
FROM (
    SELECT
        *,
        sub_rows > 0 AND num_rows > 0 AND pre_rows > 0 AS whole,
        sub_rows - (SELECT count(DISTINCT filing_id) FROM clean_filings WHERE quarter = q.quarter) AS repeats,
        (SELECT coalesce(sum(orphan_rows), 0) FROM orphan_filing_ids WHERE quarter = q.quarter AND table_name = 'num')
            AS lost_facts,
        (SELECT coalesce(sum(orphan_rows), 0) FROM orphan_filing_ids WHERE quarter = q.quarter AND table_name = 'pre')
            AS lost_lines
    FROM discover_quarters q
)
