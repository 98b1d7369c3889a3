-- uses: company_kpi_gaps
-- Each company's missing values in one wide row.
SELECT
    company_name,
    total_filings,
    count(*) FILTER (status = 'always_missing')::INTEGER AS fully_missing_kpis_count,
    string_agg(kpi, ', ' ORDER BY kpi_no) FILTER (status = 'always_missing') AS always_missing_kpis,
    string_agg(kpi, ', ' ORDER BY kpi_no) FILTER (status = 'partially_missing') AS partially_missing_kpis,
    max(missing_count) FILTER (kpi = 'revenue') AS revenue_missing_count,
    max(missing_pct) FILTER (kpi = 'revenue') AS revenue_missing_pct,
    max(missing_count) FILTER (kpi = 'cost_of_revenue') AS cost_of_revenue_missing_count,
    max(missing_pct) FILTER (kpi = 'cost_of_revenue') AS cost_of_revenue_missing_pct,
    max(missing_count) FILTER (kpi = 'gross_profit') AS gross_profit_missing_count,
    max(missing_pct) FILTER (kpi = 'gross_profit') AS gross_profit_missing_pct,
    max(missing_count) FILTER (kpi = 'operating_income') AS operating_income_missing_count,
    max(missing_pct) FILTER (kpi = 'operating_income') AS operating_income_missing_pct,
    max(missing_count) FILTER (kpi = 'depreciation_amortization') AS depreciation_amortization_missing_count,
    max(missing_pct) FILTER (kpi = 'depreciation_amortization') AS depreciation_amortization_missing_pct,
    max(missing_count) FILTER (kpi = 'income_before_tax') AS income_before_tax_missing_count,
    max(missing_pct) FILTER (kpi = 'income_before_tax') AS income_before_tax_missing_pct,
    max(missing_count) FILTER (kpi = 'net_income') AS net_income_missing_count,
    max(missing_pct) FILTER (kpi = 'net_income') AS net_income_missing_pct,
    max(missing_count) FILTER (kpi = 'total_assets') AS total_assets_missing_count,
    max(missing_pct) FILTER (kpi = 'total_assets') AS total_assets_missing_pct,
    max(missing_count) FILTER (kpi = 'total_liabilities') AS total_liabilities_missing_count,
    max(missing_pct) FILTER (kpi = 'total_liabilities') AS total_liabilities_missing_pct,
    max(missing_count) FILTER (kpi = 'equity') AS equity_missing_count,
    max(missing_pct) FILTER (kpi = 'equity') AS equity_missing_pct,
    max(missing_count) FILTER (kpi = 'receivables') AS receivables_missing_count,
    max(missing_pct) FILTER (kpi = 'receivables') AS receivables_missing_pct,
    max(missing_count) FILTER (kpi = 'payables') AS payables_missing_count,
    max(missing_pct) FILTER (kpi = 'payables') AS payables_missing_pct,
    max(missing_count) FILTER (kpi = 'inventory') AS inventory_missing_count,
    max(missing_pct) FILTER (kpi = 'inventory') AS inventory_missing_pct,
    max(missing_count) FILTER (kpi = 'operating_cash_flow') AS operating_cash_flow_missing_count,
    max(missing_pct) FILTER (kpi = 'operating_cash_flow') AS operating_cash_flow_missing_pct,
    max(missing_count) FILTER (kpi = 'investing_cash_flow') AS investing_cash_flow_missing_count,
    max(missing_pct) FILTER (kpi = 'investing_cash_flow') AS investing_cash_flow_missing_pct,
    max(missing_count) FILTER (kpi = 'financing_cash_flow') AS financing_cash_flow_missing_count,
    max(missing_pct) FILTER (kpi = 'financing_cash_flow') AS financing_cash_flow_missing_pct,
    max(missing_count) FILTER (kpi = 'capex') AS capex_missing_count,
    max(missing_pct) FILTER (kpi = 'capex') AS capex_missing_pct,
    max(missing_count) FILTER (kpi = 'ebitda') AS ebitda_missing_count,
    max(missing_pct) FILTER (kpi = 'ebitda') AS ebitda_missing_pct
FROM (
    SELECT *, list_position([
        'revenue', 'cost_of_revenue', 'gross_profit', 'operating_income', 'depreciation_amortization',
        'income_before_tax', 'net_income', 'total_assets', 'total_liabilities', 'equity', 'receivables', 'payables',
        'inventory', 'operating_cash_flow', 'investing_cash_flow', 'financing_cash_flow', 'capex', 'ebitda'
    ], kpi) AS kpi_no
    FROM company_kpi_gaps
)
GROUP BY ALL
