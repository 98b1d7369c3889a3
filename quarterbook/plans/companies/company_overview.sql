-- uses: company_growth, company_type_profile, strengths_and_concerns
-- The latest figures and findings of each company.
SELECT
    company_name, company_id, form_type, report_period, total_assets, revenue, net_income,
    change_pct AS net_income_change_pct,
    gross_margin_pct, ebitda_margin_pct, net_margin_pct, debt_to_equity, fcf_conversion_pct,
    accrual_pct, accrual_status, roe_pct, alert_count, company_type, strengths, concerns
FROM company_periods
JOIN (FROM company_growth WHERE metric = 'net_income') USING (company_name, report_period)
JOIN accrual_quality USING (company_name, report_period)
JOIN dupont_analysis USING (company_name, report_period)
JOIN operating_alerts USING (company_name, report_period)
JOIN strengths_and_concerns USING (company_name, report_period)
JOIN company_type_profile USING (company_name)
