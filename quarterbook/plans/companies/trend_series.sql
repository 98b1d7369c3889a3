-- uses: company_periods
-- The chart series in long form.
SELECT
    company_name, report_period,
    unnest([
        'revenue', 'gross_profit', 'net_income', 'operating_cash_flow', 'capex_outflow', 'fcf',
        'total_liabilities', 'equity'
    ]) AS series,
    unnest(['income', 'income', 'income', 'cash', 'cash', 'cash', 'capital', 'capital']) AS chart,
    unnest([
        revenue, gross_profit, net_income, operating_cash_flow, 0 - coalesce(capex, 0), fcf, total_liabilities, equity
    ]) AS value
FROM company_periods
