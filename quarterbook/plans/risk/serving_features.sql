-- uses: company_periods
-- The scoring ratios of each company's latest filing.
SELECT
    company_name, filing_id,
    total_liabilities / total_assets AS debt_to_assets,
    operating_income / revenue AS operating_margin,
    net_income / total_assets AS roa,
    revenue / total_assets AS asset_turnover,
    total_assets / equity AS equity_multiplier,
    (net_income - operating_cash_flow) / total_assets AS sloan_ratio,
    coalesce(receivables / nullif(payables, 0), 0) AS receivables_to_payables,
    operating_cash_flow / total_liabilities AS cash_flow_to_debt
FROM (
    SELECT
        company_name, filing_id,
        coalesce(nullif(total_assets, 0), 1) AS total_assets,
        coalesce(nullif(total_liabilities, 0), 1) AS total_liabilities,
        coalesce(nullif(equity, 0), 1) AS equity,
        coalesce(nullif(revenue, 0), 1) AS revenue,
        coalesce(operating_income, 0) AS operating_income,
        coalesce(net_income, 0) AS net_income,
        coalesce(operating_cash_flow, 0) AS operating_cash_flow,
        coalesce(receivables, 0) AS receivables,
        coalesce(payables, 0) AS payables
    FROM company_periods
    WHERE is_latest
)
