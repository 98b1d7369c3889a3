-- uses: company_periods
-- Each company's type and the reason for its missing core metrics.
SELECT *, CASE
    WHEN len(missing_metrics) = 0 THEN 'none'
    WHEN missing_metrics = ['inventory'] THEN 'expected'
    WHEN company_type IN ('Service / Technology Firm', 'Standard Operating Corporation') THEN 'undisclosed'
    ELSE 'expected'
END AS gap_reason
FROM (
    SELECT
        company_name,
        CASE
            WHEN regexp_matches(upper(company_name), 'ETF|TRUST|FUND|POOL|GRANTOR') THEN 'ETF / Investment Trust'
            WHEN contains(upper(form_type), '20-F') THEN 'Foreign Private Issuer (IFRS)'
            WHEN regexp_matches(upper(company_name), 'ACQUISITION|SPAC|SHELL|BLANK CHECK') THEN 'SPAC / Shell Entity'
            WHEN regexp_matches(
                upper(company_name), 'BANK|INSURANCE|FINANCIAL|INVESTMENT|MUTUAL|CAPITAL|LENDING|CREDIT|SAVINGS'
            ) THEN 'Financial Institution'
            WHEN inventory IS NULL THEN 'Service / Technology Firm'
            ELSE 'Standard Operating Corporation'
        END AS company_type,
        IF(revenue IS NULL, ['revenue'], [])
            || IF(cost_of_revenue IS NULL, ['cost_of_revenue'], [])
            || IF(receivables IS NULL, ['receivables'], [])
            || IF(payables IS NULL, ['payables'], [])
            || IF(inventory IS NULL, ['inventory'], [])
            || IF(capex IS NULL, ['capex'], []) AS missing_metrics
    FROM company_periods
    WHERE is_latest
)
