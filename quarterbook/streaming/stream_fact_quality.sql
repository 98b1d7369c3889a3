-- uses: clean_facts, clean_filings
-- The quality counts once all facts have arrived.
SELECT
    quarter,
    count(*) AS row_count,
    count(*) - count(report_date) AS invalid_dates,
    count(*) - count(reported_value) AS invalid_values,
    count(*) - count(is_known) AS orphan_rows
FROM clean_facts
LEFT JOIN (SELECT DISTINCT quarter, filing_id, true AS is_known FROM clean_filings) USING (quarter, filing_id)
GROUP BY quarter
