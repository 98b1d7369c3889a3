-- uses: filing_kpis_derived
-- The filings of each company period, best first.
SELECT *, row_number() OVER best_first::INTEGER AS position, first_value(filing_id) OVER best_first AS kept_filing_id
FROM (
    SELECT
        quarter, filing_id, company_name, report_period, form_type,
        list_count([
            revenue, cost_of_revenue, gross_profit, operating_income, depreciation_amortization, income_before_tax,
            net_income, total_assets, total_liabilities, equity, receivables, payables, inventory,
            operating_cash_flow, investing_cash_flow, financing_cash_flow, capex, ebitda
        ])::INTEGER AS kpi_count,
        CASE
            WHEN upper(form_type) LIKE '%10-K%' OR upper(form_type) LIKE '%20-F%' THEN 0
            WHEN upper(form_type) LIKE '%10-Q%' THEN 1
            WHEN upper(form_type) LIKE '%6-K%' THEN 2
            WHEN upper(form_type) LIKE '%8-K%' THEN 4
            ELSE 3
        END AS form_rank
    FROM filing_kpis_derived
)
WINDOW best_first AS (
    PARTITION BY company_name, report_period ORDER BY kpi_count DESC, form_rank, filing_id DESC, quarter
)
