-- uses: company_missingness
-- The first thirty companies that report every KPI.
SELECT
    row_number() OVER (ORDER BY company_name)::INTEGER AS position,
    company_name,
    total_filings,
    count(*) OVER () AS company_count,
    greatest(count(*) OVER () - 30, 0) AS not_shown
FROM company_missingness
WHERE fully_missing_kpis_count = 0
QUALIFY position <= 30
