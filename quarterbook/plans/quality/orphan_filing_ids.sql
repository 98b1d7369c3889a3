-- uses: clean_filings, clean_facts, clean_presentation
-- Filing ids without a filing in their quarter.
SELECT 'num' AS table_name, quarter, filing_id, count(*) AS orphan_rows
FROM clean_facts ANTI JOIN clean_filings USING (quarter, filing_id)
GROUP BY quarter, filing_id
UNION ALL
SELECT 'pre' AS table_name, quarter, filing_id, count(*) AS orphan_rows
FROM clean_presentation ANTI JOIN clean_filings USING (quarter, filing_id)
GROUP BY quarter, filing_id
