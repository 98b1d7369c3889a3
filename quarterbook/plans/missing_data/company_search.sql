-- uses: company_missingness
-- The first fifteen companies that match each search.
SELECT
    search_id,
    IF(company_name IS NULL, 0, row_number() OVER (same_search ORDER BY company_name))::INTEGER AS position,
    CASE count(company_name) OVER same_search WHEN 0 THEN 'none' WHEN 1 THEN 'one' ELSE 'many' END AS outcome,
    count(company_name) OVER same_search AS match_count,
    company_name,
    total_filings
FROM name_searches LEFT JOIN company_missingness ON contains(
    upper(company_name), upper(regexp_replace(search_text, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g'))
)
WINDOW same_search AS (PARTITION BY search_id)
QUALIFY position <= 15
