-- The training ratios.
SELECT
    filing_id,
    coalesce(total_liabilities / nullif(total_assets, 0), 0) AS debt_to_assets,
    coalesce(operating_income / nullif(revenue, 0), 0) AS operating_margin,
    coalesce(net_income / nullif(total_assets, 0), 0) AS roa,
    coalesce(revenue / nullif(total_assets, 0), 0) AS asset_turnover,
    coalesce(total_assets / nullif(equity, 0), 1) AS equity_multiplier,
    coalesce((net_income - operating_cash_flow) / nullif(total_assets, 0), 0) AS sloan_ratio,
    coalesce(receivables / nullif(payables, 0), 0) AS receivables_to_payables,
    coalesce(operating_cash_flow / nullif(total_liabilities, 0), 0) AS cash_flow_to_debt
FROM kpi_history
