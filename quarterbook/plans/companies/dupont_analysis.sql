-- uses: company_periods
-- Return on equity and its factors.
SELECT
    company_name, report_period,
    earnings / sales * 100 AS margin_pct,
    sales / assets AS asset_turnover,
    assets / capital AS equity_multiplier,
    earnings / capital * 100 AS roe_pct,
    0 IN (coalesce(revenue, 0), coalesce(total_assets, 0), coalesce(equity, 0)) AS defaulted
FROM (
    SELECT
        *,
        coalesce(net_income, 0) AS earnings,
        coalesce(nullif(revenue, 0), 1) AS sales,
        coalesce(nullif(total_assets, 0), 1) AS assets,
        coalesce(nullif(equity, 0), 1) AS capital
    FROM company_periods
)
