-- uses: company_missingness
-- Companies without any KPI.
SELECT company_name, total_filings, count(*) OVER () AS company_count
FROM company_missingness
WHERE fully_missing_kpis_count = 18
