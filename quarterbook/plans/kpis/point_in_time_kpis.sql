-- uses: filing_kpis_derived, period_filing_ranking, unique_filings
-- The filings that no better one preceded or accompanied, with the days on which each held its period.
WITH dated AS (
    SELECT filing_kpis_derived.*, position, filing_date
    FROM filing_kpis_derived
    JOIN period_filing_ranking USING (quarter, filing_id)
    JOIN unique_filings USING (quarter, filing_id)
    WHERE filing_date IS NOT NULL
),
holders AS (
    SELECT *, [
        revenue, cost_of_revenue, gross_profit, operating_income, depreciation_amortization, income_before_tax,
        net_income, total_assets, total_liabilities, equity, receivables, payables, inventory,
        operating_cash_flow, investing_cash_flow, financing_cash_flow, capex, ebitda
    ] AS amounts
    FROM dated
    WHERE NOT EXISTS (
        FROM dated AS rival
        WHERE rival.company_name IS NOT DISTINCT FROM dated.company_name
            AND rival.report_period IS NOT DISTINCT FROM dated.report_period
            AND rival.filing_date <= dated.filing_date AND rival.position < dated.position
    )
)
SELECT
    * EXCLUDE (position, filing_date, amounts, earlier),
    list_filter([
        'revenue', 'cost_of_revenue', 'gross_profit', 'operating_income', 'depreciation_amortization',
        'income_before_tax', 'net_income', 'total_assets', 'total_liabilities', 'equity', 'receivables', 'payables',
        'inventory', 'operating_cash_flow', 'investing_cash_flow', 'financing_cash_flow', 'capex', 'ebitda'
    ], lambda kpi, place: version > 1 AND amounts[place] IS DISTINCT FROM earlier[place]) AS changed_kpis
FROM (
    SELECT
        *, row_number() OVER in_time::INTEGER AS version, filing_date AS valid_from,
        lead(filing_date) OVER in_time AS valid_to, lag(amounts) OVER in_time AS earlier
    FROM holders
    WINDOW in_time AS (PARTITION BY company_name, report_period ORDER BY filing_date)
)
