-- uses: company_missingness
-- Companies that lack fewer than 15 KPIs.
SELECT company_name, total_filings, fully_missing_kpis_count, max(report_period) AS latest_period
FROM company_missingness JOIN kpi_history USING (company_name)
WHERE fully_missing_kpis_count < 15
GROUP BY ALL
