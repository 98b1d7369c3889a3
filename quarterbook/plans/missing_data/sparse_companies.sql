-- uses: company_missingness
-- Ten companies for each count of 15 or more missing KPIs.
SELECT
    fully_missing_kpis_count,
    row_number() OVER (same_count ORDER BY company_name)::INTEGER AS position,
    company_name,
    total_filings,
    count(*) OVER same_count AS group_size,
    greatest(count(*) OVER same_count - 10, 0) AS not_shown
FROM company_missingness
WHERE fully_missing_kpis_count >= 15
WINDOW same_count AS (PARTITION BY fully_missing_kpis_count)
QUALIFY position <= 10
