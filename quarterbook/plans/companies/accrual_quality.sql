-- uses: company_periods
-- Accruals in percent of assets, graded.
SELECT
    company_name, report_period,
    (net_income - operating_cash_flow) / nullif(total_assets, 0) * 100 AS accrual_pct,
    CASE
        WHEN accrual_pct BETWEEN -10 AND 10 THEN 'SAFE'
        WHEN accrual_pct > 10 THEN 'ACCRUAL WARNING'
        WHEN accrual_pct < -10 THEN 'CASH ACCRETIVE'
        ELSE 'INSUFFICIENT DATA'
    END AS accrual_status
FROM company_periods
