-- uses: company_periods
-- Single-quarter and trailing-year values of the income KPIs.
WITH amounts AS (
    SELECT
        company_name, report_period, kpi, stored_value,
        fiscal_period = 'FY' AS annual, fiscal_period IN ('Q1', 'Q2', 'Q3', 'Q4') AS quarterly,
        report_period = max(report_period) OVER (PARTITION BY company_name, last_day(report_period)) AS ends_month
    FROM company_periods UNPIVOT INCLUDE NULLS (stored_value FOR kpi IN (
        revenue, cost_of_revenue, gross_profit, operating_income, income_before_tax, net_income
    ))
),
singles AS (
    SELECT *, CASE WHEN quarterly THEN stored_value WHEN annual THEN stored_value - (
        SELECT CASE count(stored_value) WHEN 3 THEN sum(stored_value ORDER BY report_period DESC) END
        FROM amounts AS earlier
        WHERE earlier.company_name = amounts.company_name AND earlier.kpi = amounts.kpi
            AND earlier.ends_month AND earlier.quarterly
            AND date_diff('month', earlier.report_period, amounts.report_period) IN (3, 6, 9)
    ) END AS quarter_value
    FROM amounts
)
SELECT
    company_name, report_period, kpi, stored_value, quarter_value,
    CASE WHEN annual THEN stored_value WHEN quarterly THEN quarter_value + (
        SELECT CASE count(quarter_value) WHEN 3 THEN sum(quarter_value ORDER BY report_period DESC) END
        FROM singles AS earlier
        WHERE earlier.company_name = singles.company_name AND earlier.kpi = singles.kpi AND earlier.ends_month
            AND date_diff('month', earlier.report_period, singles.report_period) IN (3, 6, 9)
    ) END AS trailing_value
FROM singles
