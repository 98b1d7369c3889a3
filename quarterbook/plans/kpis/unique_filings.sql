-- uses: clean_filings
-- One record per quarter and filing. DuckDB sorts nulls last in both directions.
SELECT
    quarter, filing_id, company_id, company_name, fiscal_year, fiscal_period, form_type, report_period, filing_date,
    count(*) OVER (PARTITION BY quarter, filing_id) AS copies
FROM clean_filings
QUALIFY row_number() OVER (
    PARTITION BY quarter, filing_id
    ORDER BY filing_date DESC, accepted DESC, company_id, company_name, report_period, form_type, fiscal_year,
        fiscal_period
) = 1
