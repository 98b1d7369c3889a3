-- uses: eligible_companies
-- The dated rows of eligible companies, with their ratios.
SELECT
    kpi_history.*,
    report_period = latest_period AS is_latest,
    gross_profit / nullif(revenue, 0) * 100 AS gross_margin_pct,
    ebitda / nullif(revenue, 0) * 100 AS ebitda_margin_pct,
    net_income / nullif(revenue, 0) * 100 AS net_margin_pct,
    total_liabilities / nullif(equity, 0) AS debt_to_equity,
    operating_cash_flow - coalesce(capex, 0) AS fcf,
    coalesce(fcf, 0) AS fcf_or_zero,
    fcf_or_zero / nullif(ebitda, 0) * 100 AS fcf_conversion_pct
FROM kpi_history JOIN eligible_companies USING (company_name)
WHERE report_period IS NOT NULL
