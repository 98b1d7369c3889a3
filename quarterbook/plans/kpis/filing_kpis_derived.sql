-- uses: filing_kpis_reported
-- Gaps filled by accounting identities, one step after another.
WITH with_gross_profit AS (
    SELECT * REPLACE (coalesce(gross_profit, revenue - coalesce(cost_of_revenue, 0)) AS gross_profit)
    FROM filing_kpis_reported
), with_cost_of_revenue AS (
    SELECT * REPLACE (coalesce(cost_of_revenue, revenue - gross_profit) AS cost_of_revenue)
    FROM with_gross_profit
), with_revenue AS (
    SELECT * REPLACE (coalesce(revenue, gross_profit + cost_of_revenue) AS revenue)
    FROM with_cost_of_revenue
), with_equity AS (
    SELECT * REPLACE (coalesce(equity, total_assets - total_liabilities) AS equity)
    FROM with_revenue
), with_total_liabilities AS (
    SELECT * REPLACE (coalesce(total_liabilities, total_assets - equity) AS total_liabilities)
    FROM with_equity
), with_total_assets AS (
    SELECT * REPLACE (coalesce(total_assets, total_liabilities + equity) AS total_assets)
    FROM with_total_liabilities
)
SELECT
    * REPLACE (coalesce(income_before_tax, operating_income, net_income) AS income_before_tax),
    IF(operating_income IS NULL, net_income, operating_income + coalesce(depreciation_amortization, 0)) AS ebitda
FROM with_total_assets
