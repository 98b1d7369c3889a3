-- uses: company_periods
-- The market metrics of each company and period.
SELECT
    company_name, report_period,
    year(report_period) || 'Q' || quarter(report_period) AS quarter_label,
    revenue, gross_profit, ebitda, net_income, total_assets, total_liabilities, equity,
    operating_cash_flow AS ocf,
    fcf, gross_margin_pct, ebitda_margin_pct, net_margin_pct,
    net_income / nullif(total_assets, 0) * 100 AS roa_pct,
    debt_to_equity
FROM company_periods
