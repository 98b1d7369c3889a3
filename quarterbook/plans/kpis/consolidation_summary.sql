-- uses: period_filing_ranking
-- The size of a consolidation.
SELECT
    count(DISTINCT quarter) AS quarter_count,
    count(*) AS filing_rows,
    count(*) FILTER (position = 1) AS kept_rows,
    count(*) FILTER (position > 1) AS removed_rows,
    count(DISTINCT company_name) AS company_count
FROM period_filing_ranking
