-- uses: best_facts, unique_filings
-- One wide row per filing, as reported.
SELECT
    quarter, filing_id, company_id, company_name, fiscal_year, fiscal_period, form_type, report_period,
    max(reported_value) FILTER (kpi = 'revenue') AS revenue,
    max(reported_value) FILTER (kpi = 'cost_of_revenue') AS cost_of_revenue,
    max(reported_value) FILTER (kpi = 'gross_profit') AS gross_profit,
    max(reported_value) FILTER (kpi = 'operating_income') AS operating_income,
    max(reported_value) FILTER (kpi = 'depreciation_amortization') AS depreciation_amortization,
    max(reported_value) FILTER (kpi = 'income_before_tax') AS income_before_tax,
    max(reported_value) FILTER (kpi = 'net_income') AS net_income,
    max(reported_value) FILTER (kpi = 'total_assets') AS total_assets,
    max(reported_value) FILTER (kpi = 'total_liabilities') AS total_liabilities,
    max(reported_value) FILTER (kpi = 'equity') AS equity,
    max(reported_value) FILTER (kpi = 'receivables') AS receivables,
    max(reported_value) FILTER (kpi = 'payables') AS payables,
    max(reported_value) FILTER (kpi = 'inventory') AS inventory,
    max(reported_value) FILTER (kpi = 'operating_cash_flow') AS operating_cash_flow,
    max(reported_value) FILTER (kpi = 'investing_cash_flow') AS investing_cash_flow,
    max(reported_value) FILTER (kpi = 'financing_cash_flow') AS financing_cash_flow,
    max(reported_value) FILTER (kpi = 'capex') AS capex
FROM best_facts JOIN unique_filings USING (quarter, filing_id)
GROUP BY ALL
