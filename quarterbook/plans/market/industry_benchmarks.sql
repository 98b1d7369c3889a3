-- uses: ranking_values, company_periods, clean_filings
-- Each ranking value with its rank in the company's industry and that industry's median.
SELECT
    company_name, quarter_label, metric, industry, amount AS value,
    count(*) OVER peers AS company_count,
    median(amount) OVER peers AS industry_median,
    rank() OVER (peers ORDER BY amount DESC) AS position
FROM ranking_values
JOIN (SELECT company_name, company_id FROM company_periods WHERE is_latest) USING (company_name)
JOIN (
    SELECT company_id, floor(first(sic_code ORDER BY filing_date DESC NULLS LAST, sic_code) / 100)::INTEGER AS industry
    FROM clean_filings
    WHERE sic_code IS NOT NULL
    GROUP BY company_id
) USING (company_id)
WINDOW peers AS (PARTITION BY quarter_label, metric, industry)
