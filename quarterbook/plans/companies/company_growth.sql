-- uses: company_periods
-- The latest period against the one before.
SELECT
    *,
    (current_value - previous_value) / nullif(abs(previous_value), 0) * 100 AS change_pct,
    IF(metric = 'debt_to_equity', change_pct < 0, change_pct >= 0) AS favourable
FROM (
    SELECT
        company_name, metric, report_period,
        lag(report_period) OVER oldest_first AS previous_period,
        current_value,
        lag(current_value) OVER oldest_first AS previous_value
    FROM company_periods UNPIVOT INCLUDE NULLS (current_value FOR metric IN (
        revenue, net_income, gross_margin_pct, ebitda_margin_pct, net_margin_pct, debt_to_equity, fcf_or_zero,
        fcf_conversion_pct
    ))
    WINDOW oldest_first AS (PARTITION BY company_name, metric ORDER BY report_period)
    QUALIFY is_latest
)
