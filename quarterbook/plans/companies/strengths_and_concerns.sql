-- uses: company_periods, accrual_quality, dupont_analysis, operating_alerts
-- The findings for each company's latest period.
SELECT
    company_name, report_period,
    IF(len(good) = 0, ['stable_baseline'], good) AS strengths,
    IF(len(bad) = 0, ['no_alerts'], bad) AS concerns
FROM (
    SELECT
        company_name, report_period,
        IF(accrual_status = 'SAFE', ['earnings_quality'], [])
            || IF(roe_pct > 15, ['strong_roe'], [])
            || IF(debt_to_equity < 0.5, ['low_leverage'], [])
            || IF(ebitda_margin_pct > 20, ['high_ebitda_margin'], []) AS good,
        IF(accrual_status = 'ACCRUAL WARNING', ['accrual_warning'], [])
            || IF(roe_pct < 5, ['low_roe'], [])
            || IF(debt_to_equity > 1.5, ['high_leverage'], [])
            || IF(ebitda_margin_pct < 5, ['low_ebitda_margin'], [])
            || IF(margin_compression, ['margin_compression'], [])
            || IF(negative_leverage, ['negative_leverage'], [])
            || IF(sales_contraction, ['sales_contraction'], []) AS bad
    FROM company_periods
    JOIN accrual_quality USING (company_name, report_period)
    JOIN dupont_analysis USING (company_name, report_period)
    JOIN operating_alerts USING (company_name, report_period)
    WHERE is_latest
)
