-- uses: company_periods
-- The statement history.
SELECT
    company_name, report_period, 'FY' || fiscal_year || ' ' || fiscal_period AS fiscal_label,
    revenue, gross_margin_pct, ebitda_margin_pct, net_margin_pct, total_assets, total_liabilities, equity,
    debt_to_equity, operating_cash_flow, fcf_or_zero, fcf_conversion_pct
FROM company_periods
